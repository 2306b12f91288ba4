SELECT * FROM study_sessions
