-- DuckDB lower-cases letter by letter, so Unicode's two rules that do more are applied first.
SELECT tweet_id, user_id, publish_ts, kind,
    lower(replace(
        regexp_replace(entry ->> '$.text', '(\p{L})Σ($|\P{L})', '\1ς\2', 'g'),
        'İ', 'i' || chr(775))) AS tag
FROM (
    SELECT *, unnest(json_extract(json_extract(doc, '$.entities.' || kind || 's'), '$[*]')) AS entry
    FROM (SELECT *, unnest(['hashtag', 'symbol']) AS kind FROM {{topic_tweets}})
)
WHERE json_type(entry, '$.text') = 'VARCHAR' AND tag <> ''
