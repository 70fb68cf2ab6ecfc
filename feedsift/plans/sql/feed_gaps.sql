SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us,
    epoch_us(gap_end) // 20000000 - epoch_us(gap_start) // 20000000 - 1 AS empty_windows
FROM (
    SELECT lag(publish_ts) OVER (ORDER BY publish_ts) AS gap_start, publish_ts AS gap_end
    FROM {{read_messages}}
)
WHERE gap_us > 20000000
