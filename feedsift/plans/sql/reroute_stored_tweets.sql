SELECT * EXCLUDE (route), route AS old_route,
    if(contains(tweet_txt, 'looking for a job') AND NOT contains(tweet_txt, 'are you looking'),
        'classified', 'general') AS route
FROM {{routed_stored_tweets}}
