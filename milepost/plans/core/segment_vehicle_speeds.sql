SELECT vid, xway, avg_speed FROM segment_averages WHERE seg = 5
