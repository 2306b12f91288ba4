SELECT * FROM masteries
