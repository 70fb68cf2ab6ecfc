SELECT tweets.*, segment
FROM {{tweet_rows}} AS tweets, LATERAL (
    SELECT DISTINCT coalesce(segment, 'unknown') AS segment
    FROM watched_accounts AS watched
    WHERE watched.user_id = tweets.user_id AND epoch_us(added_ts) <= epoch_us("timestamp")
        AND (removed_ts IS NULL OR epoch_us(removed_ts) > epoch_us("timestamp"))
)
