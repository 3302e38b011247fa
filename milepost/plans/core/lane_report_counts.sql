SELECT hour_start AS window_start, xway, lane, min(time_s) AS time_s, count(*) AS n_reports
FROM timed WHERE time_s IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL GROUP BY ALL
