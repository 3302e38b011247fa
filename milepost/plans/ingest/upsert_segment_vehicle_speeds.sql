SELECT * FROM segment_averages
