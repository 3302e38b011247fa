SELECT hour_start AS window_start, xway, vid, avg_speed
FROM ranked_segment_averages WHERE seg = 5 AND place = 1
