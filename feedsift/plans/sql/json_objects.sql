-- Each distinct payload that starts with a standard JSON object without repeated keys.
WITH payloads AS (
    SELECT DISTINCT payload FROM topic_messages WHERE regexp_matches(payload, '^[ \t\r\n]*\{')
), pieces AS (
    SELECT payload, unnest(list) AS piece, generate_subscripts(list, 1) AS position
    FROM (
        SELECT payload, regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|[^"{}]+|.') AS list
        FROM payloads
        WHERE NOT json_valid(payload)
    )
), depths AS (
    SELECT *, sum((piece = '{')::INT - (piece = '}')::INT)
        OVER (PARTITION BY payload ORDER BY position) AS depth
    FROM pieces
), up_to_closing_brace AS (
    SELECT * FROM depths
    QUALIFY position <= min(position) FILTER (depth = 0 AND piece = '}') OVER (PARTITION BY payload)
), candidates AS (
    SELECT payload, payload AS doc FROM payloads
    UNION ALL
    SELECT payload, string_agg(piece, '' ORDER BY position) FROM up_to_closing_brace GROUP BY ALL
), standard AS MATERIALIZED (
    -- DuckDB also accepts trailing commas, NaN and Infinity.
    SELECT * FROM candidates
    WHERE json_valid(doc) AND NOT regexp_matches(
        regexp_replace(doc, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT payload, doc
FROM standard, json_tree(doc) AS node
GROUP BY ALL
HAVING count(*) = count(DISTINCT (node.parent, node.key))
