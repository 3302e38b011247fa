SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, n_copies, conflicting
FROM position_reports
JOIN (
    SELECT min(report_id) AS report_id, count(*) AS n_copies,
        count(DISTINCT [spd, xway, lane, dir, seg, pos]) > 1 AS conflicting
    FROM position_reports WHERE vid IS NOT NULL AND time_s IS NOT NULL GROUP BY vid, time_s
) USING (report_id)
