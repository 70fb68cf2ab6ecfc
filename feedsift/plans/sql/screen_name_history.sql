WITH sightings AS (
    SELECT user_id, "timestamp" AS valid_from, max(screen_name) AS screen_name
    FROM {{routed_stored_tweets}}
    WHERE screen_name <> ''
    GROUP BY ALL
), changes AS (
    SELECT * FROM sightings
    QUALIFY screen_name
        IS DISTINCT FROM lag(screen_name) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER author)::INT AS "version", screen_name, valid_from,
    lead(valid_from) OVER author AS valid_to
FROM changes
WINDOW author AS (PARTITION BY user_id ORDER BY valid_from)
