SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s, count(*) AS n_reports,
    trunc(sum(spd) / count(*))::INT AS avg_speed, max(spd) AS max_speed
FROM (
    SELECT *, count(*) FILTER (gap_s > 300) OVER (PARTITION BY vid ORDER BY time_s) AS session_no
    FROM (
        SELECT *, time_s::BIGINT - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) AS gap_s
        FROM plausible
    )
)
GROUP BY vid, session_no
