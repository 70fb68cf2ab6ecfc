SELECT message_id, publish_ts, payload,
    if(doc IS NULL, 'malformed', 'invalid') AS reason,
    CASE
        WHEN doc IS NULL THEN NULL
        WHEN tweet_id IS NULL THEN 'id_str'
        WHEN tweet_txt IS NULL THEN 'text'
        WHEN json_type(doc, '$.user') IS DISTINCT FROM 'OBJECT' THEN 'user'
        WHEN user_id IS NULL THEN 'user.id_str'
        ELSE 'user.screen_name'
    END AS field
FROM {{inspected_messages}}
WHERE NOT is_tweet
