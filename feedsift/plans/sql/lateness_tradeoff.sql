WITH marked AS (
    SELECT (epoch_us(publish_ts) // 20000000 + 1) * 20000000 AS window_end,
        max(epoch_us(publish_ts)) OVER (
            ORDER BY epoch_us(received_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS watermark
    FROM topic_messages
)
SELECT lateness_ms::BIGINT AS lateness_ms, count(window_end) AS dropped_rows,
    count(DISTINCT window_end) AS windows_affected,
    count(window_end) / (SELECT nullif(count(*), 0) FROM topic_messages) AS dropped_share
FROM (VALUES (0::BIGINT), (500), (5000), (60000), (600000), (3600000)) AS settings (lateness_ms)
LEFT JOIN marked ON watermark - window_end >= lateness_ms * 1000
GROUP BY lateness_ms
