SELECT topic_partition, count(*) FILTER (reason IS NULL) AS stored_rows,
       count(reason) AS rejected_rows, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       coalesce(sum(CAST(salary_in_usd AS DOUBLE)) FILTER (reason IS NULL), 0) AS usd_total
FROM {{typed_messages}}
GROUP BY topic_partition
