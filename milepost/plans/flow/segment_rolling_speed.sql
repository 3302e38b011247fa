SELECT *, avg(mean_speed) OVER (
    PARTITION BY xway, dir, seg ORDER BY minute_start RANGE BETWEEN 300 PRECEDING AND 60 PRECEDING
) AS prior_speed
FROM (
    SELECT xway, dir, seg, minute_start, count(*) AS n_vehicles, avg(own_speed) AS mean_speed
    FROM (
        SELECT xway, dir, seg, minute_start, vid, avg(spd) AS own_speed FROM plausible GROUP BY ALL
    )
    GROUP BY ALL
)
