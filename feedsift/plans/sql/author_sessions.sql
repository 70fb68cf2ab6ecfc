WITH marked AS (
    SELECT user_id, "timestamp", route,
        "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")
            > INTERVAL 10 MINUTE AS after_pause
    FROM {{topic_tweets}}
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY "timestamp") AS burst
    FROM marked
)
SELECT user_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS tweets,
    count(*) FILTER (route = 'classified') AS classified
FROM numbered
GROUP BY user_id, burst
