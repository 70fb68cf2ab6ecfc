WITH kept AS MATERIALIZED (
    SELECT tweet_id, user_id, "timestamp", route,
        if(json_type(doc, '$.in_reply_to_status_id_str') = 'VARCHAR',
            doc ->> '$.in_reply_to_status_id_str', NULL) AS parent_id
    FROM {{topic_tweets}}
    QUALIFY row_number()
        OVER (PARTITION BY tweet_id ORDER BY publish_ts, message_id, received_ts) = 1
)
SELECT post.tweet_id, post.user_id, post."timestamp", count(reply.tweet_id) AS replies,
    min(epoch_ms(reply."timestamp") - epoch_ms(post."timestamp")) AS first_reply_ms
FROM kept AS post
LEFT JOIN kept AS reply ON reply.parent_id = post.tweet_id AND reply.user_id <> post.user_id
    AND reply."timestamp" BETWEEN post."timestamp" AND post."timestamp" + INTERVAL 30 MINUTE
WHERE post.route = 'classified'
GROUP BY ALL
