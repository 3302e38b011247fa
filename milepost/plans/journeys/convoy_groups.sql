WITH RECURSIVE meetings AS (
    SELECT xway, dir, seg, vid, lag(vid) OVER place AS other
    FROM (
        SELECT hour_start, xway, dir, seg, vid, min(time_s)::BIGINT AS t FROM complete GROUP BY ALL
    )
    WINDOW place AS (PARTITION BY hour_start, xway, dir, seg ORDER BY t, vid)
    QUALIFY t - lag(t) OVER place <= 3
),
links AS (
    SELECT a, b
    FROM (SELECT *, unnest([vid, other]) AS a, unnest([other, vid]) AS b FROM meetings)
    GROUP BY a, b HAVING count(DISTINCT [xway, dir, seg]) >= 6
),
reach AS (
    SELECT a AS vid, a AS member FROM links
    UNION
    SELECT vid, b FROM reach JOIN links ON a = member
)
SELECT vid, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE a = vid) AS n_links
FROM reach GROUP BY vid
