WITH vocabulary AS (SELECT DISTINCT word FROM {{extract_words}})
SELECT pattern,
    (SELECT count(*) FROM vocabulary WHERE regexp_full_match(word, pattern)) AS matched_words,
    (SELECT count(*) FROM vocabulary WHERE NOT regexp_full_match(word, pattern)) AS unmatched_words
FROM (VALUES ('Flourish|stomach'), ('[A-Z][a-z]+'), ('[0-9]+')) AS patterns (pattern)
