SELECT word, count(*) AS "count", word || ': ' || count(*) AS line
FROM {{extract_words}}
GROUP BY word
