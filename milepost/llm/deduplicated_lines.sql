WITH text_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
line_windows AS (
    SELECT *, line || chr(10) || lead(line) OVER page || chr(10) || lead(line, 2) OVER page AS three
    FROM text_lines WINDOW page AS (PARTITION BY doc_id ORDER BY line_no)
),
judged AS (
    SELECT *, coalesce(regexp_matches(three, '[^ \t\n\v\f\r]'), false)
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id, line_no) > 1 AS is_repeat
    FROM line_windows
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
    count(*) AS n_lines, count(*) FILTER (goes) AS n_removed
FROM covered GROUP BY doc_id
