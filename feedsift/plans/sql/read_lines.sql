SELECT unnest(regexp_extract_all(
    if(regexp_matches(file_text, '[\r\n]$'), file_text, file_text || chr(10)),
    '([^\r\n]*)(?:\r\n|\r|\n)', 1)) AS "value"
FROM text_files
WHERE file_text <> ''
