SELECT xway, dir, start_seg AS origin_seg, end_seg AS exit_seg, count(*) AS n_trips,
    avg(end_s::BIGINT - start_s) AS mean_duration_s,
    count(*) / sum(count(*)) OVER (PARTITION BY xway, dir, start_seg) AS origin_share
FROM trips WHERE trips.complete GROUP BY xway, dir, start_seg, end_seg
