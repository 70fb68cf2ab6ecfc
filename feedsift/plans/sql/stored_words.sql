SELECT *, unnest(regexp_extract_all(tweet_txt, '\p{L}+')) AS word FROM {{routed_stored_tweets}}
