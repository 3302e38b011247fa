SELECT hour_start, xway, min(time_s) AS time_s, count(*) AS n_reports
FROM exit_reports r
WHERE NOT EXISTS (
    SELECT 1 FROM exit_reports e WHERE e.delivery < r.delivery AND e.time_s >= r.hour_start + 3600
)
GROUP BY ALL
