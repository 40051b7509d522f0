WITH amounts AS (
    SELECT request_id, level_label, job_title, predicted_salary, salary_in_usd,
           coalesce(salary_in_usd, predicted_salary) AS amount
    FROM {{model_rows}}
    WHERE origin <> 'log' AND work_year IS NOT NULL
)
SELECT request_id, predicted_salary, count(salary_in_usd) OVER peers AS peer_count,
       count(salary_in_usd) OVER (peers ORDER BY amount) AS peers_at_or_below,
       peers_at_or_below / nullif(peer_count, 0) AS market_rank
FROM amounts
WINDOW peers AS (PARTITION BY level_label, job_title)
QUALIFY request_id IS NOT NULL
