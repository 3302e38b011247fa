SELECT vid, count(*) AS n_reports, count(*) FILTER (jump) AS n_jumps,
    min(time_s) FILTER (jump) AS first_jump_s
FROM (
    SELECT vid, time_s, time_s::BIGINT - lag(time_s) OVER seen AS elapsed_s,
        elapsed_s <= 60 AND (
            xway <> lag(xway) OVER seen OR abs(pos::BIGINT - lag(pos) OVER seen) > 220 * elapsed_s
        ) AS jump
    FROM complete WINDOW seen AS (PARTITION BY vid ORDER BY time_s, report_id)
)
GROUP BY vid HAVING n_jumps >= 3
