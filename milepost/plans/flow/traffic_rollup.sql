SELECT
    CASE grouping(hour_start, xway, dir, seg)
        WHEN 0 THEN 'segment' WHEN 1 THEN 'direction' WHEN 3 THEN 'expressway' WHEN 7 THEN 'hour'
        ELSE 'total'
    END AS grain,
    hour_start, xway, dir, seg, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles,
    count(*) FILTER (lane = 4) AS n_exit_reports, avg(spd) AS mean_speed
FROM plausible GROUP BY ROLLUP (hour_start, xway, dir, seg) HAVING count(*) > 0
