WITH RECURSIVE objects AS MATERIALIZED (
    SELECT *, row_number() OVER () AS object_id FROM {{json_objects}}
), nodes AS MATERIALIZED (
    SELECT object_id, node.id, node.parent, node.key, node.type FROM objects, json_tree(doc) AS node
), paths AS (
    SELECT object_id, id, type, NULL::VARCHAR AS path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT child.object_id, child.id, child.type,
        if(above.type = 'ARRAY', above.path || '[]', concat_ws('.', above.path, child.key))
    FROM paths AS above
    JOIN nodes AS child ON child.object_id = above.object_id AND child.parent = above.id
), fields AS (
    SELECT DISTINCT object_id, path,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_type
    FROM paths
    WHERE path IS NOT NULL
)
SELECT path, json_type, count(*) AS messages, min(publish_ts) AS first_seen,
    max(publish_ts) AS last_seen
FROM fields JOIN objects USING (object_id) JOIN {{read_messages}} USING (payload)
GROUP BY ALL
