SELECT tweet_id, user_id, "timestamp",
    time_bucket(INTERVAL 20 SECOND, "timestamp") AS window_start,
    window_start + INTERVAL 20 SECOND AS window_end,
    epoch_ms("timestamp") - epoch_ms(window_start) AS offset_ms
FROM {{topic_tweets}}
