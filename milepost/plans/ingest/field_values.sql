SELECT line_id, time_s, vid, spd, xway, lane, dir, seg, pos FROM lines
