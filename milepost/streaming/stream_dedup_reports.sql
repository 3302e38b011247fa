SELECT DISTINCT time_s, vid, spd, xway, lane, dir, seg, pos
FROM position_reports WHERE time_s IS NOT NULL AND vid IS NOT NULL
