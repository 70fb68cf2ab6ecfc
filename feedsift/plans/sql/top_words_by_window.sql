WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start, route, word,
        count(*) AS "count"
    FROM {{stored_words}}
    GROUP BY ALL
)
SELECT window_start, route,
    (row_number() OVER (together ORDER BY "count" DESC, word))::INT AS rank,
    word, "count", "count" / sum("count") OVER together AS "share"
FROM counts
WINDOW together AS (PARTITION BY window_start, route)
QUALIFY rank <= 10
