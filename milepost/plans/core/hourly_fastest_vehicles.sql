SELECT window_start, xway, vid, avg_speed FROM hourly_averages
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, vid) = 1
