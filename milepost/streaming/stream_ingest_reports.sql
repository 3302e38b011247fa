SELECT (floor(time_s / 3600) * 3600)::BIGINT AS hour_start, xway, count(*) AS n_reports,
    count(DISTINCT vid) AS n_vehicles, sum(spd)::BIGINT AS sum_spd
FROM lines WHERE fits_table GROUP BY ALL
