SELECT tick_s, vid, xway, dir, lane, lead(vid) OVER queue AS ahead_vid,
    abs(lead(pos_ft) OVER queue - pos_ft) AS gap_ft
FROM ticks WHERE dir IN (0, 1) AND lane BETWEEN 1 AND 3
WINDOW queue AS (PARTITION BY tick_s, xway, dir, lane ORDER BY pos_ft * (1 - 2 * dir), vid)
QUALIFY spd >= 40 AND gap_ft < 200
