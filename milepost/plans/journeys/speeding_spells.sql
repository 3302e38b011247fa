WITH ordered AS (
    SELECT *, count(*) FILTER (spd IS NULL OR spd <= 60) OVER half_hour AS n_breaks,
        row_number() OVER half_hour AS place,
        lead(report_id) OVER half_hour AS next_id, lead(spd) OVER half_hour AS next_spd
    FROM timed WHERE time_s IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
    WINDOW half_hour AS (PARTITION BY vid, xway, half_start ORDER BY time_s, report_id)
)
SELECT vid, xway, half_start AS window_start, half_start + 1800 AS window_end,
    row_number() OVER (PARTITION BY vid, xway, half_start ORDER BY n_breaks) AS spell_no,
    min(time_s) AS start_s, max(time_s) AS end_s, count(*) AS n_reports, max(spd) AS max_speed,
    last(next_id ORDER BY place) AS next_report_id, last(next_spd ORDER BY place) AS next_speed
FROM ordered WHERE spd > 60
GROUP BY vid, xway, half_start, n_breaks HAVING count(*) >= 3
