SELECT file_name, job, count(*) AS n_lines, count(*) FILTER (NOT fits) AS n_bad,
    min(line_id) FILTER (NOT fits) AS first_bad_line_id, bool_and(fits) AS runnable
FROM (
    SELECT file_name, line_id, unnest(['exit_lane', 'speeding', 'segment']) AS job,
        unnest([fits_exit_lane, fits_speeding, fits_segment]) AS fits
    FROM lines
)
GROUP BY file_name, job
