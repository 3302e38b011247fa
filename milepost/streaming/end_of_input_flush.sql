SELECT hour_start, xway, min(time_s) AS time_s, count(*) AS n_reports
FROM exit_reports GROUP BY ALL
