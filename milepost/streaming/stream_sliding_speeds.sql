SELECT window_start, xway, dir, seg, count(*) AS n_reports,
    trunc(sum(spd) / count(*))::INT AS avg_speed, min(spd) AS min_speed, max(spd) AS max_speed
FROM (
    SELECT *, unnest(range(minute_start - 240, minute_start + 1, 60)) AS window_start
    FROM through_traffic
)
GROUP BY ALL
