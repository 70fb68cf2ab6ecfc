SELECT tweet_id, tweet_txt, "timestamp", user_id, screen_name, route FROM {{topic_tweets}}
