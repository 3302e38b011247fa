SELECT vid, xway, avg_speed FROM ranked_segment_averages WHERE seg = 5 AND place = 1
