SELECT *, n_exiting / nullif(sum(n_exiting) OVER (PARTITION BY hour_start, xway), 0) AS exit_share
FROM (
    SELECT hour_start, xway, dir, seg, count(DISTINCT vid) FILTER (lane = 0) AS n_entering,
        count(DISTINCT vid) FILTER (lane = 4) AS n_exiting
    FROM complete WHERE lane IN (0, 4) GROUP BY ALL
)
