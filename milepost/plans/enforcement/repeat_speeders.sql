WITH windows AS (
    SELECT vid, five_start, trunc(sum(spd) / count(*)) > 60 AS speeding,
        count(*) OVER (PARTITION BY vid) AS n_windows
    FROM timed WHERE time_s IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL
    GROUP BY vid, five_start
),
streaks AS (
    SELECT vid, n_windows, min(five_start) AS start_s, count(*) AS n
    FROM (
        SELECT *, five_start - 300 * row_number() OVER (PARTITION BY vid ORDER BY five_start) AS run
        FROM windows WHERE speeding
    )
    GROUP BY vid, n_windows, run
)
SELECT vid, n_windows, sum(n)::BIGINT AS n_speeding, max(n) AS longest_streak,
    first(start_s ORDER BY n DESC, start_s) AS streak_start
FROM streaks GROUP BY vid, n_windows HAVING sum(n) >= 3
