SELECT hour_start, seg, xway, place, vid, avg_speed FROM ranked_segment_averages WHERE place <= 3
