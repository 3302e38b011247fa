SELECT hour_start AS window_start, vid, xway, min(time_s) AS time_s, count(*) AS n_reports
FROM timed WHERE time_s IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL GROUP BY ALL
