SELECT vid, time_s, segment_id, toll_cents,
    sum(toll_cents) OVER (PARTITION BY vid ORDER BY time_s)::BIGINT AS balance_cents
FROM tracks JOIN road_segments USING (xway, dir, seg)
WHERE toll_cents > 0 AND (NOT is_step OR seg <> prev_seg)
