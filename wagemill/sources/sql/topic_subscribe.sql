SELECT topic_partition, msg_offset, sent_at, payload FROM salary_messages
