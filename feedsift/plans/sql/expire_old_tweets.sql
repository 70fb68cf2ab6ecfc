SELECT "timestamp"::DATE AS day, route, count(*) AS row_count, count(DISTINCT tweet_id) AS tweets,
    count(DISTINCT user_id) AS authors, count(*) FILTER ("timestamp" >= '2024-02-27') AS rows_left
FROM {{routed_stored_tweets}}
GROUP BY ALL
