SELECT hour_start, xway, min(time_s) AS time_s, count(*) AS n_reports
FROM exit_reports WHERE hour_start + 3600 <= (SELECT max(time_s) FROM exit_reports) GROUP BY ALL
