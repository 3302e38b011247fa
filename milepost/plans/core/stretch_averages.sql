SELECT * FROM stretch_averages
