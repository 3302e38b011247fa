SELECT report_id, time_s, vid, segment_id, spd, coalesce(shown_limit, posted_limit) AS limit_mph,
    CASE WHEN shown_limit IS NULL THEN 'posted' ELSE 'sign' END AS limit_source
FROM plausible r
JOIN road_segments USING (xway, dir, seg)
LEFT JOIN limit_changes c
    ON c.xway = r.xway AND c.dir = r.dir AND c.seg = r.seg AND from_s <= time_s
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY from_s DESC, change_id DESC) = 1
    AND spd > limit_mph
