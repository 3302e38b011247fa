SELECT xway, allowance_s, count(*) AS n_reports,
    count(*) FILTER (highest_s > time_s) AS n_out_of_order,
    greatest(coalesce(max(highest_s - time_s), 0), 0) AS max_lag_s,
    count(*) FILTER (highest_s - allowance_s >= hour_start + 3600) AS n_lost
FROM (
    SELECT *, unnest([0, 30, 300, 1800]) AS allowance_s
    FROM (
        SELECT *, max(time_s::BIGINT) OVER (
            PARTITION BY xway ORDER BY report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS highest_s
        FROM timed WHERE time_s IS NOT NULL AND xway IS NOT NULL
    )
)
GROUP BY xway, allowance_s
