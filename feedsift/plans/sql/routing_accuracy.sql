WITH routed AS (
    SELECT tweet_id, bool_or(route = 'classified') AS classified
    FROM {{routed_stored_tweets}}
    GROUP BY ALL
)
SELECT count(*) FILTER (classified AND label) AS true_positives,
    count(*) FILTER (classified AND NOT label) AS false_positives,
    count(*) FILTER (NOT classified AND label) AS false_negatives,
    count(*) FILTER (NOT classified AND NOT label) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM routed JOIN {{majority_labels}} USING (tweet_id)
