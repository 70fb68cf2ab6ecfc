SELECT tweet_id, tweet_txt, "timestamp", user_id, screen_name FROM {{topic_tweets}}
