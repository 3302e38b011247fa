SELECT vid, xway, avg_speed FROM hourly_averages
