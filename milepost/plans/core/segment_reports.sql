SELECT * EXCLUDE (received_s, delivery) FROM position_reports WHERE seg = 5
