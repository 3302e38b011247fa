SELECT line_id, file_name, raw_line, (number - 1)::INT AS bad_field,
    CASE
        WHEN coalesce(texts[number], '') = '' THEN 'missing'
        WHEN regexp_full_match(texts[number], '[+-]?[0-9]+') THEN 'overflow'
        ELSE 'not_integer'
    END AS reason
FROM (SELECT *, [n FOR n IN range(1, 8) IF numbers[n] IS NULL][1] AS number FROM split_lines)
WHERE number IS NOT NULL
