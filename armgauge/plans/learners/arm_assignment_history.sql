SELECT learner_id AS _id, period_no, arm AS recommendation_method, valid_from, valid_to
FROM arm_periods
