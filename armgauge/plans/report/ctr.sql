SELECT recommendation_method, ctr FROM report
