WITH typed AS (
    SELECT *,
        if(regexp_full_match("timestamp",
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'),
            make_timestamp(epoch_us(try_cast("timestamp" AS TIMESTAMPTZ))), NULL) AS instant
    FROM exported_tweets
)
SELECT tweet_id, tweet_txt, instant AS "timestamp", user_id, screen_name,
    CASE
        WHEN tweet_id || tweet_txt || typed."timestamp" || user_id || screen_name IS NULL
            THEN 'missing_field'
        WHEN instant IS NULL THEN 'bad_timestamp'
        ELSE 'loaded'
    END AS status
FROM typed
