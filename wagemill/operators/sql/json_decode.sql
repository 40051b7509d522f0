SELECT * EXCLUDE (sent_at, payload, json_keys) FROM {{decoded_messages}}
