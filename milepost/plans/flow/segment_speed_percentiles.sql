WITH speeds AS (
    SELECT xway, dir, seg, count(*) AS n_reports, list(spd ORDER BY spd) AS sorted
    FROM through_traffic GROUP BY ALL
),
bands AS (
    SELECT xway, dir, seg, pace_from, count(*) AS n_in_pace
    FROM (SELECT *, unnest(range(spd - 9, spd + 1))::INT AS pace_from FROM through_traffic)
    WHERE pace_from BETWEEN 0 AND 91 GROUP BY ALL
)
SELECT xway, dir, seg, n_reports, sorted[(15 * n_reports + 99) // 100] AS p15,
    sorted[(50 * n_reports + 99) // 100] AS p50, sorted[(85 * n_reports + 99) // 100] AS p85,
    pace_from, n_in_pace
FROM speeds
JOIN (
    SELECT * FROM bands
    QUALIFY row_number() OVER (PARTITION BY xway, dir, seg ORDER BY n_in_pace DESC, pace_from) = 1
) USING (xway, dir, seg)
