SELECT * FROM best
