WITH general AS (
    SELECT *, 'looking for a job in investment banking' AS phrase,
        translate(tweet_txt, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM {{topic_tweets}}
    WHERE route = 'general'
)
SELECT DISTINCT tweet_id, tweet_txt,
    CASE
        WHEN json_type(doc, '$.extended_tweet.full_text') = 'VARCHAR'
            AND contains(doc ->> '$.extended_tweet.full_text', phrase) THEN 'full_text'
        WHEN json_type(doc, '$.retweeted_status.text') = 'VARCHAR'
            AND contains(doc ->> '$.retweeted_status.text', phrase) THEN 'retweet'
        WHEN contains(lowered, phrase) THEN 'case'
        WHEN contains(regexp_replace(lowered, '\P{L}+', ' ', 'g'), phrase) THEN 'separators'
    END AS cause
FROM general
WHERE cause IS NOT NULL
