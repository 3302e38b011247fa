SELECT 1 AS output_no, vid, xway, avg_speed FROM segment_averages WHERE seg = 5
UNION ALL
SELECT 2, vid, xway, avg_speed FROM ranked_segment_averages WHERE seg = 5 AND place = 1
