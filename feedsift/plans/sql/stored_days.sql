SELECT unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY))::DATE
    AS "day"
FROM {{routed_stored_tweets}}
