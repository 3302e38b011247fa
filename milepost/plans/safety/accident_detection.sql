WITH RECURSIVE reach AS (
    SELECT vid, xway, dir, lane, pos, start_s AS own_s, end_s, start_s FROM stops
    UNION
    SELECT r.vid, xway, dir, lane, pos, own_s, r.end_s, s.start_s
    FROM reach r JOIN stops s USING (xway, dir, lane, pos)
    WHERE r.start_s BETWEEN s.start_s AND s.end_s
)
SELECT xway, dir, lane, pos, start_s, max(end_s) AS end_s, count(DISTINCT vid) AS n_vehicles,
    list_sort(list(DISTINCT vid)) AS vids
FROM (SELECT * EXCLUDE (start_s), min(start_s) AS start_s FROM reach GROUP BY ALL)
GROUP BY xway, dir, lane, pos, start_s HAVING n_vehicles >= 2
