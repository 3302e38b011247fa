SELECT report_id, time_s, vid, spd, segment_id, posted_limit, plate
FROM plausible JOIN road_segments USING (xway, dir, seg) LEFT JOIN vehicles USING (vid)
WHERE spd - 15 > posted_limit
