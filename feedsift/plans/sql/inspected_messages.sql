-- Every message with its JSON object, if it is one, and the required fields that it has.
SELECT *,
    tweet_id || tweet_txt || user_id || screen_name IS NOT NULL AS is_tweet,
    if(contains(tweet_txt, 'looking for a job in investment banking'), 'classified', 'general')
        AS route
FROM (
    SELECT message_id, payload, doc,
        make_timestamp(epoch_us(publish_ts)) AS publish_ts,
        make_timestamp(epoch_us(received_ts)) AS received_ts,
        make_timestamp(epoch_us(publish_ts) // 1000 * 1000) AS "timestamp",
        if(json_type(doc, '$.id_str') = 'VARCHAR', doc ->> '$.id_str', NULL) AS tweet_id,
        if(json_type(doc, '$.text') = 'VARCHAR', doc ->> '$.text', NULL) AS tweet_txt,
        if(json_type(doc, '$.user.id_str') = 'VARCHAR', doc ->> '$.user.id_str', NULL) AS user_id,
        if(json_type(doc, '$.user.screen_name') = 'VARCHAR', doc ->> '$.user.screen_name', NULL)
            AS screen_name
    FROM topic_messages LEFT JOIN {{json_objects}} USING (payload)
)
