WITH messages AS (
    SELECT min(epoch_us(publish_ts)) AS published_us,
        greatest(published_us, min(epoch_us(received_ts))) AS taken_us
    FROM topic_messages GROUP BY message_id
), minutes AS (
    SELECT 60000000 * unnest(generate_series(first_minute, last_minute)) AS start_us
    FROM (
        SELECT min(published_us) // 60000000 AS first_minute, max(taken_us) // 60000000 AS last_minute
        FROM messages
    )
)
SELECT make_timestamp(start_us) AS minute_start,
    count(*) FILTER (published_us >= start_us) AS published,
    count(*) FILTER (taken_us < start_us + 60000000) AS taken,
    count(*) FILTER (taken_us >= start_us + 60000000) AS backlog,
    start_us + 60000000 - min(published_us) FILTER (taken_us >= start_us + 60000000) AS oldest_age_us
FROM minutes LEFT JOIN messages ON published_us < start_us + 60000000 AND taken_us >= start_us
GROUP BY start_us
