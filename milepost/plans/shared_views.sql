-- Views that the statements beside the jobs build on.
WITH
timed AS (
    SELECT *,
        (floor(time_s / 60) * 60)::BIGINT AS minute_start,
        (floor(time_s / 300) * 300)::BIGINT AS five_start,
        (floor(time_s / 900) * 900)::BIGINT AS quarter_start,
        (floor(time_s / 1800) * 1800)::BIGINT AS half_start,
        (floor(time_s / 3600) * 3600)::BIGINT AS hour_start
    FROM position_reports
),
averageable AS (
    SELECT * FROM timed
    WHERE time_s IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
),
complete AS (
    SELECT * FROM averageable
    WHERE lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
plausible AS (SELECT * FROM complete WHERE spd BETWEEN 0 AND 100),
through_traffic AS (SELECT * FROM plausible WHERE lane BETWEEN 1 AND 3),
exit_reports AS (SELECT * FROM timed WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL),
stretch_averages AS (
    SELECT half_start AS window_start, xway, vid, min(time_s) AS first_time_s,
        count(*) AS n_reports, trunc(sum(spd) / count(*))::INT AS avg_speed
    FROM averageable WHERE dir = 0 AND seg BETWEEN 2 AND 7 GROUP BY ALL
),
speeder_lists AS (
    SELECT window_start, xway, min(first_time_s) AS time_s, count(*) AS n_vehicles,
        list(vid ORDER BY vid) AS vids
    FROM stretch_averages WHERE avg_speed > 60 GROUP BY ALL
),
hourly_averages AS (
    SELECT hour_start AS window_start, vid, first(xway ORDER BY time_s, xway) AS xway,
        min(time_s) AS first_time_s, count(*) AS n_reports,
        trunc(sum(spd) / count(*))::INT AS avg_speed
    FROM averageable GROUP BY ALL
),
segment_averages AS (
    SELECT hour_start, seg, vid, first(xway ORDER BY time_s, xway) AS xway, count(*) AS n_reports,
        trunc(sum(spd) / count(*))::INT AS avg_speed, max(delivery) AS last_delivery
    FROM averageable WHERE seg IS NOT NULL GROUP BY ALL
),
ranked_segment_averages AS (
    SELECT *,
        row_number() OVER (PARTITION BY hour_start, seg, xway ORDER BY avg_speed DESC, vid)::INT
            AS place
    FROM segment_averages
),
winning_corrections AS (
    SELECT * FROM report_corrections WHERE op IN ('put', 'void')
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY (revision, correction_id) DESC) = 1
),
corrected_reports AS (
    SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, false AS corrected
    FROM position_reports WHERE report_id NOT IN (SELECT report_id FROM winning_corrections)
    UNION ALL
    SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, true
    FROM winning_corrections WHERE op = 'put'
),
points AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY report_id) = 1
),
tracks AS (
    SELECT *, row_number() OVER track AS point_no,
        lag(time_s) OVER track AS prev_time_s, lag(spd) OVER track AS prev_spd,
        lag(lane) OVER track AS prev_lane, lag(seg) OVER track AS prev_seg,
        lag(pos) OVER track AS prev_pos,
        coalesce(
            time_s::BIGINT - lag(time_s) OVER track <= 120
                AND xway = lag(xway) OVER track AND dir = lag(dir) OVER track,
            false
        ) AS is_step
    FROM points WINDOW track AS (PARTITION BY vid ORDER BY time_s)
),
trips AS (
    SELECT vid, trip_no, xway, dir, min(time_s) AS start_s, max(time_s) AS end_s,
        arg_min(seg, time_s) AS start_seg, arg_max(seg, time_s) AS end_seg, count(*) AS n_reports,
        abs(arg_max(pos, time_s)::BIGINT - arg_min(pos, time_s)) AS distance_ft,
        trunc(sum(spd) / count(*))::INT AS avg_speed,
        arg_min(lane, time_s) = 0 AND arg_max(lane, time_s) = 4 AS complete
    FROM (
        SELECT *, sum((NOT is_step)::INT) OVER (PARTITION BY vid ORDER BY time_s)::BIGINT AS trip_no
        FROM tracks
    )
    GROUP BY vid, trip_no, xway, dir
),
stops AS (
    SELECT vid, xway, dir, lane, pos, min(time_s) AS start_s, max(time_s) AS end_s,
        list(time_s ORDER BY time_s)[4] AS fourth_s
    FROM (
        SELECT *,
            point_no - row_number() OVER (PARTITION BY vid, xway, dir, lane, pos ORDER BY time_s)
                AS stay
        FROM tracks
    )
    GROUP BY vid, xway, dir, lane, pos, stay HAVING count(*) >= 4
),
ticks AS (
    SELECT vid, tick_s, xway, dir, prev_lane AS lane, prev_spd AS spd,
        prev_pos + floor(
            (pos::BIGINT - prev_pos) * (tick_s - prev_time_s) / (time_s::BIGINT - prev_time_s)
        )::BIGINT AS pos_ft
    FROM (
        SELECT *, unnest(range((ceil(prev_time_s / 30) * 30)::BIGINT, time_s, 30)) AS tick_s
        FROM tracks WHERE is_step
    )
),
driving_profiles AS (
    SELECT hour_start, vid, count(*) AS n_reports,
        list(spd ORDER BY spd)[(count(*) + 1) // 2] AS median_speed,
        sum(weight * spd) / sum(weight) AS weighted_speed, greatest(max(fall), 0) AS max_drop
    FROM (
        SELECT *, least(coalesce(lead(time_s) OVER hourly - time_s::BIGINT, 30), 30) AS weight,
            coalesce(spd::BIGINT - lead(spd) OVER hourly, 0) AS fall
        FROM timed WHERE time_s IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL
        WINDOW hourly AS (PARTITION BY hour_start, vid ORDER BY time_s, report_id)
    )
    GROUP BY hour_start, vid
),
slow_cells AS (
    SELECT xway, dir, seg, five_start, count(*) AS n, sum(spd) AS total
    FROM through_traffic GROUP BY ALL HAVING sum(spd) < 40 * count(*)
),
split_lines AS (
    SELECT *, string_split(raw_line, ',') AS texts,
        [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INT) END
            FOR t IN string_split(raw_line, ',')[1:8]] AS numbers
    FROM report_lines
),
lines AS (
    SELECT line_id, file_name, numbers[1] AS time_s, numbers[2] AS vid, numbers[3] AS spd,
        numbers[4] AS xway, numbers[5] AS lane, numbers[6] AS dir, numbers[7] AS seg,
        numbers[8] AS pos,
        list_count(list_select(numbers, [1, 4, 5])) = 3 AS fits_exit_lane,
        list_count(list_select(numbers, [1, 2, 3, 4, 6, 7])) = 6 AS fits_speeding,
        list_count(list_select(numbers, [1, 2, 3, 4, 7])) = 5 AS fits_segment,
        list_count(numbers[1:7]) = 7 AS fits_table
    FROM split_lines
),
line_exit_counts AS (
    SELECT min(time_s) AS time_s, xway, 4 AS lane, count(*) AS n_reports
    FROM lines WHERE fits_exit_lane AND lane = 4 GROUP BY floor(time_s / 3600), xway
),
line_speeding_report AS (
    SELECT min(first_s) AS time_s, xway, count(*) AS n_vehicles,
        '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
    FROM (
        SELECT floor(time_s / 1800) AS half_hour, xway, vid, min(time_s) AS first_s
        FROM lines WHERE fits_speeding AND dir = 0 AND seg BETWEEN 2 AND 7
        GROUP BY ALL HAVING trunc(sum(spd) / count(*)) > 60
    )
    GROUP BY half_hour, xway
),
line_segment_averages AS (
    SELECT floor(time_s / 3600) AS hour_no, vid, first(xway ORDER BY time_s, xway) AS xway,
        trunc(sum(spd) / count(*))::INT AS avg_speed
    FROM lines WHERE fits_segment AND seg = 5 GROUP BY ALL
),
line_segment_outputs AS (
    SELECT 1 AS output_no, vid, xway, avg_speed FROM line_segment_averages
    UNION ALL
    SELECT 2, vid, xway, avg_speed FROM line_segment_averages
    QUALIFY row_number() OVER (PARTITION BY hour_no, xway ORDER BY avg_speed DESC, vid) = 1
)
