WITH stated AS (
    SELECT *,
        if(json_type(doc, '$.timestamp_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                AND regexp_full_match(doc ->> '$.timestamp_ms', '[0-9]{1,13}'),
            try_cast(doc ->> '$.timestamp_ms' AS BIGINT), NULL) AS payload_ms
    FROM {{topic_tweets}}
)
SELECT message_id, tweet_id,
    coalesce(make_timestamp(payload_ms * 1000), "timestamp") AS event_ts,
    if(payload_ms IS NULL, 'message', 'payload') AS time_source,
    epoch_ms(event_ts) - epoch_ms("timestamp") AS shift_ms,
    time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start
FROM stated
