WITH tweets AS {{tweet_rows}}, winners AS (
    SELECT tweet_txt, rule_id, category
    FROM (SELECT DISTINCT tweet_txt FROM tweets)
    JOIN routing_rules ON enabled AND phrase <> '' AND contains(tweet_txt, phrase)
    QUALIFY row_number() OVER (PARTITION BY tweet_txt ORDER BY priority NULLS LAST, rule_id) = 1
)
SELECT tweets.*, rule_id, coalesce(category, 'general') AS category
FROM tweets LEFT JOIN winners USING (tweet_txt)
