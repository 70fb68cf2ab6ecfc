SELECT tweet_id, "timestamp"::DATE AS "day", route, '@' || screen_name AS handle,
    length(tweet_txt) AS text_length
FROM {{routed_stored_tweets}}
