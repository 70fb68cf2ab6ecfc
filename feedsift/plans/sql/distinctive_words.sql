WITH counts AS (
    SELECT word, count(*) FILTER (route = 'classified') AS classified_count,
        count(*) FILTER (route = 'general') AS general_count
    FROM (
        SELECT route, unnest(regexp_extract_all(tweet_txt, '\p{L}+')) AS word
        FROM (SELECT DISTINCT tweet_id, tweet_txt, route FROM {{routed_stored_tweets}})
    )
    GROUP BY ALL
)
SELECT *,
    ((classified_count + 1) / (sum(classified_count) OVER () + count(*) OVER ()))
        / ((general_count + 1) / (sum(general_count) OVER () + count(*) OVER ())) AS lift
FROM counts
QUALIFY classified_count + general_count >= 5
