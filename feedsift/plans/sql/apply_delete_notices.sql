WITH notices AS (
    SELECT doc ->> '$.delete.status.id_str' AS tweet_id,
        doc ->> '$.delete.status.user_id_str' AS user_id
    FROM {{json_objects}}
    WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR'
        AND json_type(doc, '$.delete.status.user_id_str') = 'VARCHAR'
)
SELECT * FROM {{append_table}} ANTI JOIN notices USING (tweet_id, user_id)
