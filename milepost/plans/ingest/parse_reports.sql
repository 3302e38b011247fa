SELECT line_id, time_s, vid, spd, xway, lane, dir, seg, pos,
    make_timestamp(time_s::BIGINT * 1000000) AS event_time
FROM lines WHERE fits_table
