WITH candidates AS (
    SELECT * EXCLUDE (route), true AS was_stored FROM {{routed_stored_tweets}}
    UNION ALL
    SELECT *, false FROM {{tweet_rows}}
)
SELECT * EXCLUDE (was_stored),
    CASE
        WHEN was_stored THEN 'unchanged'
        WHEN bool_or(was_stored) OVER (PARTITION BY tweet_id) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY "timestamp" DESC, tweet_txt DESC, user_id DESC, screen_name DESC, was_stored DESC) = 1
