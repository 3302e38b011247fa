SELECT xway, dir, seg, min(five_start) AS start_s, max(five_start) + 300 AS end_s,
    count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, min(total / n) AS lowest_speed
FROM through_traffic
JOIN (
    SELECT *,
        five_start - 300 * row_number() OVER (PARTITION BY xway, dir, seg ORDER BY five_start)
            AS run
    FROM slow_cells
) USING (xway, dir, seg, five_start)
GROUP BY xway, dir, seg, run HAVING count(DISTINCT five_start) >= 2
