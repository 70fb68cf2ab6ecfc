WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT time_bucket(INTERVAL 20 SECOND, publish_ts) AS window_start, route, received_ts,
        window_start + INTERVAL 20 SECOND AS window_end
    FROM {{topic_tweets}}
), firings (window_start, route, window_end, since, fired) AS (
    SELECT window_start, route, window_end, min(received_ts),
        least(min(received_ts) + INTERVAL 5 SECOND, window_end)
    FROM arrivals
    WHERE received_ts < window_end
    GROUP BY window_start, route, window_end
    UNION ALL
    SELECT f.window_start, f.route, f.window_end, f.fired,
        least(min(a.received_ts) + INTERVAL 5 SECOND, f.window_end)
    FROM firings AS f
    LEFT JOIN arrivals AS a
        ON a.window_start = f.window_start AND a.route = f.route AND a.received_ts >= f.fired
    WHERE f.fired < f.window_end
    GROUP BY f.window_start, f.route, f.window_end, f.fired
), panes AS (
    SELECT window_start, route, fired, if(fired < window_end, 'EARLY', 'ON_TIME') AS timing,
        count(*) FILTER (received_ts >= since AND received_ts < fired) AS tweets
    FROM firings JOIN arrivals USING (window_start, route, window_end)
    GROUP BY ALL
    UNION ALL
    SELECT window_start, route, window_end + INTERVAL 500 MILLISECOND AS fired, 'LATE', count(*)
    FROM arrivals
    WHERE received_ts >= window_end AND received_ts < fired
    GROUP BY ALL
)
SELECT window_start, route,
    (row_number() OVER (PARTITION BY window_start, route ORDER BY fired) - 1)::INT AS pane_index,
    timing, tweets
FROM panes
