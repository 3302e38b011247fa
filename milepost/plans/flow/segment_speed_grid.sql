WITH observed AS (
    SELECT segment_id, quarter_start AS observed_at, avg(spd) AS speed
    FROM through_traffic JOIN road_segments USING (xway, dir, seg) GROUP BY ALL
),
grid AS (
    SELECT segment_id, posted_limit,
        unnest((SELECT list(DISTINCT observed_at) FROM observed)) AS slot_start
    FROM road_segments
)
SELECT g.segment_id, slot_start, coalesce(speed, posted_limit) AS speed,
    CASE
        WHEN observed_at = slot_start THEN 'observed'
        WHEN observed_at < slot_start THEN 'carried'
        ELSE 'posted'
    END AS basis
FROM grid g
LEFT JOIN observed o
    ON o.segment_id = g.segment_id AND observed_at BETWEEN slot_start - 3600 AND slot_start
QUALIFY row_number() OVER (PARTITION BY g.segment_id, slot_start ORDER BY observed_at DESC) = 1
