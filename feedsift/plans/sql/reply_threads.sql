WITH RECURSIVE tweets AS MATERIALIZED (
    SELECT tweet_id,
        min(doc ->> '$.in_reply_to_status_id_str')
            FILTER (json_type(doc, '$.in_reply_to_status_id_str') = 'VARCHAR') AS parent_id
    FROM {{topic_tweets}}
    GROUP BY ALL
), placed AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth
    FROM tweets
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT tweet_id FROM tweets)
    UNION ALL
    SELECT tweets.tweet_id, root_id, depth + 1
    FROM placed JOIN tweets ON tweets.parent_id = placed.tweet_id
)
SELECT tweet_id, root_id, depth, thread_size
FROM tweets
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM placed)
    USING (tweet_id)
