SELECT message_id, make_timestamp(epoch_us(publish_ts)) AS publish_ts,
    make_timestamp(epoch_us(received_ts)) AS received_ts, ordering_key, payload
FROM topic_messages
