SELECT * FROM report ORDER BY recommendation_method
