SELECT vid, tick_s, xway, dir, lane, pos_ft FROM ticks
