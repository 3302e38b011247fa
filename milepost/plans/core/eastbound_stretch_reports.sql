SELECT * EXCLUDE (received_s, delivery) FROM position_reports WHERE dir = 0 AND seg BETWEEN 2 AND 7
