WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY xway, dir, five_start, seg) AS id FROM slow_cells
),
touching AS (
    SELECT a.id AS a, b.id AS b FROM cells a JOIN cells b USING (xway, dir)
    WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.five_start - b.five_start) <= 300
),
reach AS (
    SELECT id AS origin, id FROM cells
    UNION
    SELECT origin, b FROM reach JOIN touching ON a = id WHERE b > origin
)
SELECT xway, dir, min(five_start) AS start_s, arg_min(seg, id) AS first_seg,
    max(five_start) + 300 AS end_s, min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells,
    sum(total) / sum(n) AS mean_speed
FROM cells JOIN (SELECT id, min(origin) AS jam FROM reach GROUP BY id) USING (id)
GROUP BY xway, dir, jam
