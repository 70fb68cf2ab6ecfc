SELECT tweet_id, "timestamp",
    time_bucket(INTERVAL 20 SECOND, "timestamp") AS window_start,
    window_start + INTERVAL 20 SECOND AS window_end
FROM {{routed_stored_tweets}}
