SELECT * EXCLUDE (sent_at, payload, reason, bad_field) FROM {{typed_messages}} WHERE reason IS NULL
