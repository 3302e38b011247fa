WITH judged AS (
    SELECT delivery, time_s, unnest([
        {job: 'exit_lane', fits: fits_exit_lane, wanted: lane = 4, length: 3600},
        {job: 'speeding', fits: fits_speeding, wanted: dir = 0 AND seg BETWEEN 2 AND 7, length: 1800},
        {job: 'segment', fits: fits_segment, wanted: seg = 5, length: 3600}
    ], recursive := true)
    FROM lines JOIN report_lines USING (line_id)
),
clocks AS (
    SELECT delivery, job,
        max(max(time_s) FILTER (fits AND wanted)) OVER (
            PARTITION BY job ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM judged GROUP BY delivery, job
)
SELECT delivery, job, count(*) FILTER (NOT fits) AS n_bad,
    count(*) FILTER (fits AND NOT wanted) AS n_filtered,
    count(*) FILTER (fits AND wanted AND newest_before >= (floor(time_s / length) + 1) * length)
        AS n_late,
    count(*) - n_bad - n_filtered - n_late AS n_counted
FROM judged JOIN clocks USING (delivery, job)
GROUP BY delivery, job
