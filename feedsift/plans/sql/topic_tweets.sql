SELECT * FROM {{inspected_messages}} WHERE is_tweet
