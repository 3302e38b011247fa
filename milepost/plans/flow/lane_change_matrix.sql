SELECT xway, dir, prev_lane AS from_lane, lane AS to_lane, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY xway, dir, prev_lane) AS move_share
FROM tracks WHERE is_step GROUP BY xway, dir, prev_lane, lane
