WITH paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_order) > 600000000 AS after_pause
    FROM salary_messages
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY sent_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS burst
    FROM paused
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY sent_at)
)
SELECT topic_partition, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       min(msg_offset) AS lowest_offset, max(msg_offset) AS highest_offset, count(*) AS deliveries
FROM numbered
GROUP BY topic_partition, burst
