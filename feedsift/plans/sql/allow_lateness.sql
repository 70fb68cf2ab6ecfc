SELECT message_id, tweet_id,
    time_bucket(INTERVAL 20 SECOND, publish_ts) + INTERVAL 20 SECOND AS window_end,
    epoch_us(received_ts) - epoch_us(window_end) AS late_us,
    if(late_us < 500000, 'accepted', 'dropped') AS verdict
FROM {{topic_tweets}}
WHERE late_us >= 0
