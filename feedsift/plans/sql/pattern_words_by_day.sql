WITH uses AS (
    SELECT word, "timestamp"::DATE AS used
    FROM {{stored_words}}
    WHERE regexp_full_match(word, '[Hh]ir(e|ed|ing)|[Ii]ntern(ship)?s?')
)
SELECT "day", word, count(*) FILTER (used = "day") AS "count",
    count(*) FILTER (used <= "day") AS running_count
FROM {{stored_days}}, uses
GROUP BY ALL
