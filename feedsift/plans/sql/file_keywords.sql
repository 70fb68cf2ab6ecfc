WITH counts AS (
    SELECT file_id, word, count(*) AS "count" FROM {{extract_words}} GROUP BY ALL
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS files,
        "count" * ln((SELECT count(DISTINCT file_id) FROM counts) / files) AS score
    FROM counts
)
SELECT file_id,
    (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word))::INT AS rank,
    word, "count", files, score
FROM scored
QUALIFY rank <= 5
