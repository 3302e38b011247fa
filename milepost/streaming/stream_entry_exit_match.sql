SELECT e.report_id AS entry_id, e.vid, e.xway, e.time_s AS entry_s, e.seg AS entry_seg,
    x.time_s AS exit_s, x.seg AS exit_seg
FROM (SELECT * FROM complete WHERE lane = 0) e
LEFT JOIN (SELECT * FROM complete WHERE lane = 4) x
    ON x.vid = e.vid AND x.xway = e.xway AND x.dir = e.dir
    AND x.time_s > e.time_s AND x.time_s <= e.time_s::BIGINT + 3600
QUALIFY row_number() OVER (PARTITION BY e.report_id ORDER BY x.time_s, x.report_id) = 1
