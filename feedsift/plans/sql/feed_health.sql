SELECT time_bucket(INTERVAL 10 MINUTE, received_ts) AS window_start,
    count(*) AS deliveries,
    count(*) FILTER (is_tweet AND route = 'classified') AS classified,
    count(*) FILTER (is_tweet AND route = 'general') AS general,
    count(*) FILTER (NOT is_tweet AND doc IS NOT NULL) AS invalid,
    count(*) FILTER (doc IS NULL) AS malformed,
    count(*) FILTER (delivery > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_ts) AS delivery
    FROM {{inspected_messages}}
)
GROUP BY ALL
