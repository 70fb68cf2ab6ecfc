SELECT count(*) AS line_count,
    count(*) FILTER (regexp_full_match("value", '[\x00-\x20]*')) AS empty_lines
FROM {{read_lines}}
