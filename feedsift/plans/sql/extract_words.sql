SELECT file_id, unnest(regexp_extract_all(file_text, '\p{L}+')) AS word FROM text_files
