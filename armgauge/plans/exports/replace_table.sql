SELECT * FROM learners
