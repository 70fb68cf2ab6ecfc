WITH counts AS (
    SELECT date_trunc('minute', publish_ts) AS minute_start, count(DISTINCT message_id) AS messages
    FROM {{read_messages}}
    GROUP BY ALL
), every_minute AS (
    SELECT minute_start, coalesce(messages, 0) AS messages
    FROM (
        SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
            AS minute_start
        FROM counts
    ) LEFT JOIN counts USING (minute_start)
)
SELECT *, avg(messages) OVER recent AS baseline, stddev_pop(messages) OVER recent AS spread,
    messages > baseline + 3 * spread + 1e-9 AS is_spike
FROM every_minute
WINDOW recent AS (ORDER BY minute_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 30
