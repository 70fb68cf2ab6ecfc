WITH expected AS (SELECT * EXCLUDE (route) FROM {{routed_stored_tweets}}),
actual AS (SELECT * EXCLUDE (status) FROM {{restore_exported_tweets}})
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'missing' AS side FROM (FROM expected EXCEPT ALL FROM actual)
    UNION ALL
    SELECT *, 'unexpected' FROM (FROM actual EXCEPT ALL FROM expected)
)
GROUP BY ALL
