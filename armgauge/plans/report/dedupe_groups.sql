SELECT * FROM chart_rows
