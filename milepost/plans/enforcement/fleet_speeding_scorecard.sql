SELECT fleet_id, count(*) AS n_vehicles, coalesce(sum(checked), 0)::BIGINT AS n_checked,
    coalesce(sum(above), 0)::BIGINT AS n_over, sum(above) / sum(checked) AS over_share,
    first(vid ORDER BY above DESC, vid) FILTER (above > 0) AS worst_vid
FROM vehicles
LEFT JOIN (
    SELECT vid, count(*) AS checked, count(*) FILTER (spd > posted_limit) AS above
    FROM plausible JOIN road_segments USING (xway, dir, seg)
    WHERE posted_limit IS NOT NULL GROUP BY vid
) USING (vid)
WHERE fleet_id IS NOT NULL GROUP BY fleet_id
