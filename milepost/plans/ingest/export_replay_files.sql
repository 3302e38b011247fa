SELECT xway, hour_start,
    row_number() OVER (PARTITION BY xway, hour_start ORDER BY time_s, report_id) AS line_no,
    concat_ws(',', time_s, vid, spd, xway, lane, dir, seg, pos) AS raw_line
FROM averageable WHERE lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
