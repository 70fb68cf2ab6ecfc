WITH current_files AS (
    SELECT file_id FROM text_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_ts DESC, file_id DESC) = 1
)
SELECT word, count(*) AS "count", count(DISTINCT file_id) AS files
FROM {{extract_words}} JOIN current_files USING (file_id)
GROUP BY ALL
