SELECT * EXCLUDE (received_s, delivery) FROM position_reports WHERE seg BETWEEN 2 AND 7
