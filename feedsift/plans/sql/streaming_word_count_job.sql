SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS "count"
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, publish_ts) AS window_start,
        unnest(regexp_extract_all(tweet_txt, '\p{L}+')) AS word
    FROM {{topic_tweets}}
)
GROUP BY ALL
