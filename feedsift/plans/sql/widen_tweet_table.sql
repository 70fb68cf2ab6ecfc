WITH archived AS MATERIALIZED {{topic_tweets}}, firsts AS (
    SELECT tweet_id, if(json_type(doc, '$.lang') = 'VARCHAR', doc ->> '$.lang', NULL) AS lang,
        if(json_type(doc, '$.in_reply_to_status_id_str') = 'VARCHAR',
            doc ->> '$.in_reply_to_status_id_str', NULL) AS reply_to_id
    FROM archived
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY publish_ts, message_id, received_ts) = 1
)
SELECT * FROM (
    SELECT tweet_id, tweet_txt, "timestamp", user_id, screen_name FROM {{routed_stored_tweets}}
    UNION ALL
    SELECT tweet_id, tweet_txt, "timestamp", user_id, screen_name FROM archived
) LEFT JOIN firsts USING (tweet_id)
