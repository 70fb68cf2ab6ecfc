SELECT time_bucket(INTERVAL 10 MINUTE, publish_ts) AS window_start, kind, tag,
    count(DISTINCT tweet_id) AS tweets, count(DISTINCT user_id) AS authors
FROM {{tweet_tags}}
GROUP BY ALL
