WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT row_id, place, word, coalesce(doc_id > first_id, false) AS repeated
    FROM windows
    LEFT JOIN (SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY passage) USING (passage)
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
), outcomes AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN outcomes USING (row_id)
