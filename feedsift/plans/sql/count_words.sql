SELECT word, count(*) AS "count"
FROM (SELECT unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)
GROUP BY ALL
