SELECT xway, speed_limit, count(*) AS n_averages,
    count(*) FILTER (avg_speed > speed_limit) AS n_findings,
    count(DISTINCT vid) FILTER (avg_speed > speed_limit) AS n_vehicles
FROM (SELECT *, unnest(range(40, 101, 5))::INT AS speed_limit FROM stretch_averages)
GROUP BY xway, speed_limit
