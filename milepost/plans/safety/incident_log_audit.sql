SELECT incident_id, count(speed) AS n_slots, count(*) FILTER (speed < 40) AS n_slow,
    min(speed) AS lowest_speed,
    CASE
        WHEN bool_or(end_s <= start_s) THEN 'never_open'
        WHEN n_slow > 0 THEN 'confirmed' WHEN n_slots > 0 THEN 'doubtful' ELSE 'unobserved'
    END AS finding
FROM incident_log i
LEFT JOIN (SELECT xway, dir, seg, five_start, avg(spd) AS speed FROM through_traffic GROUP BY ALL) c
    ON c.xway = i.xway AND c.dir = i.dir AND c.seg = i.seg
    AND start_s < five_start + 300 AND coalesce(end_s, start_s::BIGINT + 1800) > five_start
    AND (end_s IS NULL OR end_s > start_s)
GROUP BY incident_id
