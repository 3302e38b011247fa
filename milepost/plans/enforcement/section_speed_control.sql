WITH on_stretch AS (
    SELECT * FROM complete WHERE dir = 0 AND seg BETWEEN 2 AND 7
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY report_id) = 1
),
flagged AS (
    SELECT *, coalesce(
        time_s::BIGINT - lag(time_s) OVER track > 120 OR xway <> lag(xway) OVER track, true
    ) AS starts
    FROM on_stretch WINDOW track AS (PARTITION BY vid ORDER BY time_s)
),
passes AS (
    SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s, xway,
        arg_max(pos, time_s)::BIGINT - arg_min(pos, time_s) AS distance_ft
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY vid ORDER BY time_s) AS run FROM flagged)
    GROUP BY vid, xway, run HAVING arg_min(seg, time_s) = 2 AND arg_max(seg, time_s) = 7
)
SELECT *, 15 * distance_ft // nullif(22 * (end_s::BIGINT - start_s), 0) AS section_speed
FROM passes WHERE section_speed > 60
