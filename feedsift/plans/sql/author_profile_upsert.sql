SELECT user_id, screen_name,
    if(json_type(doc, '$.user.location') = 'VARCHAR', doc ->> '$.user.location', NULL) AS location,
    if(json_type(doc, '$.user.followers_count') IN ('BIGINT', 'UBIGINT'),
        try_cast(doc ->> '$.user.followers_count' AS BIGINT), NULL) AS followers,
    min("timestamp") OVER author AS first_seen,
    max("timestamp") OVER author AS last_seen,
    count(*) OVER author AS deliveries
FROM {{topic_tweets}}
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (author ORDER BY publish_ts DESC, message_id DESC, received_ts DESC) = 1
