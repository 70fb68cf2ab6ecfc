SELECT time_bucket(INTERVAL 10 MINUTE, publish_ts) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    message_id, publish_ts, received_ts, payload
FROM {{read_messages}}
