SELECT tweet_id, tweet_txt, make_timestamp(epoch_us("timestamp")) AS "timestamp", user_id,
    screen_name,
    if(contains(tweet_txt, 'looking for a job in investment banking'), 'classified', 'general')
        AS route
FROM stored_tweets
