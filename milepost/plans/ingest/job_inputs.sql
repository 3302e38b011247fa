SELECT line_id, 'speeding' AS job, time_s, vid, spd, xway, NULL::INT AS lane, dir, seg
FROM lines WHERE fits_speeding
UNION ALL
SELECT line_id, 'segment', time_s, vid, spd, xway, NULL, NULL, seg FROM lines WHERE fits_segment
UNION ALL
SELECT line_id, 'exit_lane', time_s, NULL, NULL, xway, lane, NULL, NULL
FROM lines WHERE fits_exit_lane
