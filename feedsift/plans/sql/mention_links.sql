-- Each pair of accounts of which one mentions the other, in both directions.
WITH mentions AS (
    SELECT user_id, entry ->> '$.id_str' AS other_id
    FROM (
        SELECT user_id, unnest(json_extract(doc, '$.entities.user_mentions[*]')) AS entry
        FROM {{topic_tweets}}
    )
    WHERE json_type(entry, '$.id_str') = 'VARCHAR' AND other_id <> user_id
)
SELECT user_id, other_id FROM mentions UNION SELECT other_id, user_id FROM mentions
