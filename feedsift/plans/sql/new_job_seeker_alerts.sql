WITH RECURSIVE classified AS MATERIALIZED {{filter_phrase}}, alerts AS (
    SELECT user_id, 1 AS alert_number, min("timestamp") AS alert_ts FROM classified GROUP BY user_id
    UNION ALL
    SELECT user_id, alert_number + 1, min("timestamp")
    FROM alerts JOIN classified USING (user_id)
    WHERE "timestamp" >= alert_ts + INTERVAL 1 HOUR
    GROUP BY user_id, alert_number
)
SELECT *,
    user_id IN (SELECT user_id FROM {{routed_stored_tweets}} WHERE route = 'classified') AS known
FROM alerts
