SELECT line AS "value" FROM {{word_count_job}}
