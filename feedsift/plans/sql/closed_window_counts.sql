WITH windowed AS (
    SELECT publish_ts, route, time_bucket(INTERVAL 20 SECOND, publish_ts) AS window_start,
        window_start + INTERVAL 20 SECOND AS window_end
    FROM {{topic_tweets}}
)
SELECT window_start, window_end, route, count(*) AS tweets
FROM windowed
WHERE window_end + INTERVAL 500 MILLISECOND <= (SELECT max(publish_ts) FROM windowed)
GROUP BY ALL
