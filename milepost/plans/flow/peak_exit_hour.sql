SELECT xway, peak_start, count(*) AS n_reports, n_total, count(*) / n_total AS peak_share
FROM (
    SELECT xway, n_total, unnest(range(five_start - 3300, five_start + 1, 300)) AS peak_start
    FROM (SELECT *, count(*) OVER (PARTITION BY xway) AS n_total FROM exit_reports)
)
GROUP BY xway, peak_start, n_total
QUALIFY row_number() OVER (PARTITION BY xway ORDER BY count(*) DESC, peak_start) = 1
