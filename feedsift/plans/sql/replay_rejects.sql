WITH repaired AS (
    SELECT message_id,
        coalesce(tweet_id, nullif(regexp_extract(json_extract(doc, '$.id'), '^-?\d+$'), ''))
            AS tweet_id,
        coalesce(tweet_txt,
            if(json_type(doc, '$.full_text') = 'VARCHAR', doc ->> '$.full_text', NULL))
            AS tweet_txt,
        "timestamp",
        coalesce(user_id, nullif(regexp_extract(json_extract(doc, '$.user.id'), '^-?\d+$'), ''))
            AS user_id,
        screen_name
    FROM {{inspected_messages}}
    WHERE NOT is_tweet
)
SELECT *,
    if(contains(tweet_txt, 'looking for a job in investment banking'), 'classified', 'general')
        AS route
FROM repaired
WHERE tweet_id || tweet_txt || user_id || screen_name IS NOT NULL
