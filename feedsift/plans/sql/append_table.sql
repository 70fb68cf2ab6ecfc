SELECT * EXCLUDE (route) FROM {{route_tweets_backfill}}
