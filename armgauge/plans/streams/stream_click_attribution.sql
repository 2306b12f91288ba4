FROM credited_clicks
