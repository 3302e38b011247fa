SELECT * FROM corrected_reports
