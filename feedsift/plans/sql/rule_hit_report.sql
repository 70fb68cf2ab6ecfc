WITH hits AS MATERIALIZED (
    SELECT rule_id, enabled, tweet_id, user_id
    FROM routing_rules JOIN stored_tweets ON phrase <> '' AND contains(tweet_txt, phrase)
), judged AS (
    SELECT *, NOT EXISTS (
        FROM hits AS other
        WHERE other.tweet_id = hits.tweet_id AND other.rule_id <> hits.rule_id AND other.enabled
    ) AS sole
    FROM hits
)
SELECT rule_id, category, count(DISTINCT tweet_id) AS tweets, count(DISTINCT user_id) AS authors,
    count(DISTINCT tweet_id) FILTER (sole) AS sole_tweets
FROM routing_rules LEFT JOIN judged USING (rule_id)
GROUP BY ALL
