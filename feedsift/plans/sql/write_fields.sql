SELECT tweet_id, "timestamp", user_id,
    if(json_type(doc, '$.lang') = 'VARCHAR', doc ->> '$.lang', NULL) AS lang,
    if(json_type(doc, '$.user.followers_count') IN ('BIGINT', 'UBIGINT'),
        try_cast(doc ->> '$.user.followers_count' AS BIGINT), NULL) AS followers,
    if(json_type(doc, '$.user.verified') = 'BOOLEAN',
        (doc ->> '$.user.verified') = 'true', NULL) AS verified,
    json_type(doc, '$.retweeted_status') IS NOT DISTINCT FROM 'OBJECT' AS is_retweet,
    length(tweet_txt)::INT AS text_length
FROM {{topic_tweets}}
