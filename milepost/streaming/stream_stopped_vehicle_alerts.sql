SELECT vid, start_s AS since_s, fourth_s AS alert_s, xway, dir, lane, pos FROM stops
