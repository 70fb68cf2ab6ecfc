SELECT * FROM {{routed_stored_tweets}}
UNION ALL
SELECT * FROM {{route_tweets}}
