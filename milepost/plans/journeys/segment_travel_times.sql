WITH visits AS (
    SELECT vid, xway, dir, seg, time_s,
        is_step AND seg::BIGINT - prev_seg = CASE dir WHEN 0 THEN 1 WHEN 1 THEN -1 END AS crossing
    FROM tracks WHERE NOT is_step OR seg <> prev_seg
),
passages AS (
    SELECT xway, dir, seg, lead(time_s) OVER track - time_s::BIGINT AS duration_s
    FROM visits WINDOW track AS (PARTITION BY vid ORDER BY time_s)
    QUALIFY crossing AND lead(crossing) OVER track
)
SELECT xway, dir, seg, count(*) AS n_passages, avg(duration_s) AS mean_s,
    list(duration_s ORDER BY duration_s)[(95 * count(*) + 99) // 100] AS p95_s
FROM passages GROUP BY xway, dir, seg
