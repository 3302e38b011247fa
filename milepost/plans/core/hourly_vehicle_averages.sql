SELECT * FROM hourly_averages
