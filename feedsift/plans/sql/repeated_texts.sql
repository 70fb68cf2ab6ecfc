SELECT tweet_txt, route, count(*) AS row_count, count(DISTINCT tweet_id) AS tweets,
    count(DISTINCT user_id) AS authors, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {{routed_stored_tweets}}
WHERE NOT starts_with(tweet_txt, 'RT @') AND regexp_matches(tweet_txt, '[^\x00-\x20]')
GROUP BY ALL
HAVING authors > 1
