SELECT incident_id, vid, min(time_s) AS alert_s,
    first(away ORDER BY time_s, report_id)::INT AS segments_away, count(*) AS n_reports
FROM (
    SELECT *, (i.seg::BIGINT - r.seg) * CASE dir WHEN 0 THEN 1 WHEN 1 THEN -1 END AS away
    FROM complete r JOIN incident_log i USING (xway, dir)
    WHERE lane <> 4 AND time_s >= start_s AND time_s < coalesce(end_s, start_s::BIGINT + 1800)
)
WHERE away BETWEEN 0 AND 4 GROUP BY incident_id, vid
