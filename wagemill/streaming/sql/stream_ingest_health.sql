WITH judged AS (
    SELECT time_bucket(INTERVAL 1 HOUR, sent_at, 'UTC') AS hour_start, reason IS NULL AS accepted,
           coalesce(NOT isnan(salary), false) AND work_year IS NOT NULL
               AND salary_in_usd IS NOT NULL AND remote_ratio IS NOT NULL
               AND experience_level || employment_type || job_title || salary_currency
                   || employee_residence || company_location || company_size IS NOT NULL AS complete
    FROM {{typed_messages}}
)
SELECT hour_start, count(*) AS deliveries, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND NOT complete) AS incomplete,
       count(*) FILTER (accepted AND complete) AS usable
FROM judged
GROUP BY hour_start
