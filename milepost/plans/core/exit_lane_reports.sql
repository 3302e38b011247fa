SELECT * EXCLUDE (received_s, delivery) FROM position_reports WHERE lane = 4
