SELECT vid, sum(spd)::BIGINT AS sum_spd, count(*) AS n_reports,
    trunc(sum(spd) / count(*))::INT AS avg_speed
FROM position_reports WHERE vid IS NOT NULL AND spd IS NOT NULL GROUP BY vid
