SELECT topic_partition, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS missing_messages
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS previous
    FROM salary_messages
)
WHERE msg_offset - previous > 1
