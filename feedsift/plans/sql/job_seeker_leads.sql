WITH marked AS (
    SELECT *, route = 'classified' AND NOT starts_with(tweet_txt, 'RT @') AS is_lead
    FROM {{routed_stored_tweets}}
)
SELECT user_id,
    last(screen_name ORDER BY "timestamp", screen_name) AS screen_name,
    count(DISTINCT tweet_id) FILTER (is_lead) AS lead_tweets,
    count(DISTINCT tweet_id) AS all_tweets,
    min("timestamp") FILTER (is_lead) AS first_lead_ts,
    max("timestamp") FILTER (is_lead) AS last_lead_ts,
    last(tweet_txt ORDER BY "timestamp", tweet_txt) FILTER (is_lead) AS latest_txt
FROM marked
GROUP BY user_id
HAVING bool_or(is_lead)
