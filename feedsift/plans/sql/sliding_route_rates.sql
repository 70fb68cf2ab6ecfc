SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS tweets,
    count(*) FILTER (route = 'classified') AS classified, classified / tweets AS classified_share
FROM (
    SELECT route, date_trunc('minute', publish_ts) - to_minutes(unnest(range(10))) AS window_start
    FROM {{topic_tweets}}
)
GROUP BY window_start
