WITH kept AS (
    SELECT * FROM {{word_count_job}} WHERE regexp_full_match(word, 'Flourish|stomach')
), expected (word, "count") AS (
    VALUES ('Flourish', 3::BIGINT), ('stomach', 1)
)
SELECT word, "count",
    CASE
        WHEN kept.word IS NULL THEN 'missing'
        WHEN expected.word IS NULL THEN 'unexpected'
        ELSE 'matched'
    END AS status
FROM kept FULL JOIN expected USING (word, "count")
