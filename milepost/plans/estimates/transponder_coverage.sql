WITH readings AS (
    SELECT *, (floor(start_s / 300) * 300)::BIGINT AS five_start
    FROM detector_counts JOIN road_segments USING (segment_id)
    WHERE start_s IS NOT NULL AND n_vehicles BETWEEN 1 AND 1000
    QUALIFY row_number() OVER (PARTITION BY detector_id, start_s ORDER BY reading_id) = 1
),
cells AS (
    SELECT xway, dir, seg, five_start,
        list(n_vehicles ORDER BY n_vehicles)[(count(*) + 1) // 2] AS counted
    FROM readings GROUP BY xway, dir, seg, five_start
),
hours AS (
    SELECT (floor(five_start / 3600) * 3600)::BIGINT AS hour_start, xway, count(*) AS n_cells,
        sum(counted)::BIGINT AS n_counted, coalesce(sum(seen), 0)::BIGINT AS n_seen
    FROM cells
    LEFT JOIN (
        SELECT xway, dir, seg, five_start, count(DISTINCT vid) AS seen FROM complete GROUP BY ALL
    ) USING (xway, dir, seg, five_start)
    GROUP BY ALL
)
SELECT hour_start, xway, n_cells, n_counted, n_seen, n_seen / n_counted AS reporting_share,
    coalesce(exiting, 0) AS n_exiting, n_exiting / nullif(reporting_share, 0) AS est_exiting
FROM hours
LEFT JOIN (
    SELECT hour_start, xway, count(DISTINCT vid) AS exiting FROM complete WHERE lane = 4 GROUP BY ALL
) USING (hour_start, xway)
