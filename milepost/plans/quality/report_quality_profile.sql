SELECT delivery, rule_name, count(*) AS n_reports, count(*) FILTER (broken) AS n_failed
FROM (
    SELECT delivery,
        unnest([
            'incomplete', 'speed_range', 'lane_range', 'position_mismatch', 'unknown_segment',
            'unregistered'
        ]) AS rule_name,
        unnest([
            list_count([time_s, r.vid, spd, xway, lane, dir, seg, pos]) < 8,
            spd NOT BETWEEN 0 AND 100,
            lane NOT BETWEEN 0 AND 4,
            seg <> floor(pos / 5280),
            list_count([xway, dir, seg]) = 3 AND segment_id IS NULL,
            r.vid IS NOT NULL AND v.vid IS NULL
        ]) AS broken
    FROM position_reports r
    LEFT JOIN road_segments USING (xway, dir, seg)
    LEFT JOIN vehicles v ON v.vid = r.vid
)
GROUP BY ALL
