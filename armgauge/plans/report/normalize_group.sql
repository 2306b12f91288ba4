SELECT * FROM labelled_report
