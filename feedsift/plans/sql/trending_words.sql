WITH hourly AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, word, count(DISTINCT user_id) AS authors
    FROM {{stored_words}}
    GROUP BY ALL
), scored AS (
    SELECT now.hour_start, now.word, now.authors, coalesce(sum(past.authors), 0)::BIGINT AS earlier,
        24 * now.authors / (24 + earlier) AS score
    FROM hourly AS now
    LEFT JOIN hourly AS past ON past.word = now.word
        AND past.hour_start < now.hour_start AND past.hour_start >= now.hour_start - INTERVAL 1 DAY
    WHERE now.authors >= 2 AND now.hour_start - INTERVAL 1 DAY
        >= (SELECT date_trunc('hour', min("timestamp")) FROM {{routed_stored_tweets}})
    GROUP BY now.hour_start, now.word, now.authors
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, word))::INT AS rank,
    word, authors, earlier, score
FROM scored
QUALIFY rank <= 10
