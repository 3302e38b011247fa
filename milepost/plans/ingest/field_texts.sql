SELECT line_id, texts[1] AS time_s, texts[2] AS vid, texts[3] AS spd, texts[4] AS xway,
    texts[5] AS lane, texts[6] AS dir, texts[7] AS seg, texts[8] AS pos
FROM split_lines
