SELECT * FROM file_outcomes
