SELECT vid, min(prev_time_s) AS start_s, max(time_s) AS end_s, xway, dir, count(*) AS n_steps,
    abs(arg_max(pos, time_s)::BIGINT - arg_min(prev_pos, time_s)) AS distance_ft
FROM (
    SELECT *, point_no - row_number() OVER (PARTITION BY vid ORDER BY time_s) AS run
    FROM tracks WHERE is_step AND (dir = 0 AND pos < prev_pos OR dir = 1 AND pos > prev_pos)
)
GROUP BY vid, xway, dir, run HAVING count(*) >= 3
