SELECT * FROM clean_learners WHERE selected = 0
