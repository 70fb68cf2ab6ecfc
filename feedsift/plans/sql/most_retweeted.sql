WITH counts AS (
    SELECT date_trunc('hour', publish_ts) AS hour_start,
        doc ->> '$.retweeted_status.id_str' AS original_id,
        count(DISTINCT user_id) AS retweeters, count(DISTINCT tweet_id) AS retweets
    FROM {{topic_tweets}}
    WHERE json_type(doc, '$.retweeted_status.id_str') = 'VARCHAR'
    GROUP BY ALL
)
SELECT hour_start,
    (row_number() OVER (
        PARTITION BY hour_start ORDER BY retweeters DESC, retweets DESC, original_id))::INT AS rank,
    original_id, retweeters, retweets
FROM counts
QUALIFY rank <= 10
