SELECT zone_id, min(first_s) AS time_s, xway, count(*) AS n_vehicles,
    '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM (
    SELECT zone_id, speed_limit, floor(time_s / window_s) AS window_no, xway, vid,
        min(time_s) AS first_s
    FROM averageable JOIN speed_zones ON seg BETWEEN start_seg AND end_seg
    WHERE dir = 0 AND window_s >= 1
    GROUP BY 1, 2, 3, 4, 5 HAVING trunc(sum(spd) / count(*)) > speed_limit
)
GROUP BY zone_id, window_no, xway
