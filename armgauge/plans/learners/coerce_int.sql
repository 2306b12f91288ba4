SELECT * FROM clean_learners
