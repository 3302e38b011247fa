SELECT hour_start, vid, arg_min(time_s, report_id) AS first_time_s,
    arg_min(xway, report_id) AS first_xway, trunc(sum(spd) / count(*))::INT AS avg_speed,
    min([time_s, xway]) < arg_min([time_s, xway], report_id) AS out_of_order
FROM averageable GROUP BY hour_start, vid
