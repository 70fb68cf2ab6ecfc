SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS "count"
FROM (SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start, * FROM {{stored_words}})
GROUP BY ALL
