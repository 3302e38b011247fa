SELECT * FROM stretch_averages WHERE avg_speed > 60
