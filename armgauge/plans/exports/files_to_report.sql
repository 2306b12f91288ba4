SELECT * EXCLUDE (source) FROM sourced_reports WHERE source = 'export' AND (FROM import_verdict)
