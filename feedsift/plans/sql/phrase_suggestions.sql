WITH missed AS (
    SELECT tweet_id, label, regexp_extract_all(max(tweet_txt), '\p{L}+') AS words
    FROM stored_tweets JOIN {{majority_labels}} USING (tweet_id)
    GROUP BY tweet_id, label
    HAVING NOT contains(max(tweet_txt), 'looking for a job in investment banking')
), candidates AS (
    SELECT DISTINCT tweet_id, label, array_to_string(words[start:start + extra], ' ') AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM missed), range(1, 4) AS more (extra)
    WHERE start + extra <= len(words)
)
SELECT phrase, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
    positives / count(*) AS "precision"
FROM candidates
GROUP BY phrase
HAVING positives >= 2 AND positives >= 4 * negatives
    AND 200 * positives >= (SELECT count(*) FROM missed WHERE label)
