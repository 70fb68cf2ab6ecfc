SELECT * FROM {{read_lines}}
