SELECT topic_partition, msg_offset, payload, reason, bad_field
FROM {{typed_messages}}
WHERE reason IS NOT NULL
