WITH messages AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, publish_ts) AS window_start,
        if(json_type(doc, '$.limit.track') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> '$.limit.track' AS BIGINT), NULL) AS track
    FROM {{inspected_messages}}
), notices AS (
    SELECT window_start, publish_ts, max(track) AS total FROM messages WHERE track >= 0 GROUP BY ALL
), judged AS (
    SELECT *, total < lag(total) OVER by_time / 2
        AND coalesce(lead(total) OVER by_time, 0) < lag(total) OVER by_time AS reconnects
    FROM notices WINDOW by_time AS (ORDER BY publish_ts)
), connected AS (
    SELECT *, count(*) FILTER (reconnects) OVER (ORDER BY publish_ts) AS connection FROM judged
), rises AS (
    SELECT window_start, if(reconnects, total, greatest(0, total - max(total) OVER earlier)) AS rise
    FROM connected
    WINDOW earlier AS (
        PARTITION BY connection ORDER BY publish_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT window_start, tweets, coalesce(risen, 0)::BIGINT AS withheld,
    tweets / nullif(tweets + withheld, 0) AS coverage
FROM (
    SELECT window_start, count(DISTINCT message_id) FILTER (is_tweet) AS tweets
    FROM messages GROUP BY ALL
) LEFT JOIN (SELECT window_start, sum(rise) AS risen FROM rises GROUP BY ALL) USING (window_start)
