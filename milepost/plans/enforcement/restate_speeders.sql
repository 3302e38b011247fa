SELECT window_start, xway, vid, avg_speed AS avg_before, avg_after,
    CASE
        WHEN avg_speed > 60 AND avg_after > 60 THEN 'changed'
        WHEN avg_speed > 60 THEN 'withdrawn'
        ELSE 'added'
    END AS outcome
FROM stretch_averages
FULL JOIN (
    SELECT (floor(time_s / 1800) * 1800)::BIGINT AS window_start, xway, vid,
        trunc(sum(spd) / count(*))::INT AS avg_after
    FROM corrected_reports
    WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND list_count([time_s, vid, spd, xway]) = 4
    GROUP BY ALL
) USING (window_start, xway, vid)
WHERE avg_speed IS DISTINCT FROM avg_after AND (avg_speed > 60 OR avg_after > 60)
