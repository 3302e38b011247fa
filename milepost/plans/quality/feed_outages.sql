SELECT *, first_after_s::BIGINT - last_before_s AS silent_s,
    (
        SELECT count(*) FROM position_reports r
        WHERE r.xway = gaps.xway AND time_s > last_before_s AND time_s < first_after_s
    ) AS n_held
FROM (
    SELECT xway, lag(received_s) OVER (PARTITION BY xway ORDER BY received_s) AS last_before_s,
        received_s AS first_after_s
    FROM position_reports WHERE xway IS NOT NULL
    QUALIFY first_after_s::BIGINT - last_before_s > 300
) gaps
