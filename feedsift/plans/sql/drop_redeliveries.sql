SELECT message_id, publish_ts, received_ts, payload
FROM {{read_messages}}
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_ts) = 1
