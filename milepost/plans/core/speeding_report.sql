SELECT * FROM line_speeding_report
