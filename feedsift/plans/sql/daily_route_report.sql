WITH dated AS (
    SELECT tweet_id, user_id, route, "timestamp"::DATE AS posted,
        min(posted) OVER (PARTITION BY user_id, route) AS first_posted
    FROM {{routed_stored_tweets}}
), grid AS (
    SELECT "day", unnest(['classified', 'general']) AS route FROM {{stored_days}}
)
SELECT "day", grid.route,
    count(DISTINCT tweet_id) FILTER (posted = "day") AS tweets,
    count(DISTINCT user_id) FILTER (posted = "day") AS authors,
    count(DISTINCT user_id) FILTER (first_posted = "day") AS new_authors,
    count(DISTINCT user_id) AS authors_7d
FROM grid LEFT JOIN dated ON dated.route = grid.route AND posted BETWEEN "day" - 6 AND "day"
GROUP BY ALL
