WITH objects AS (
    SELECT CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, list_distinct(json_keys) AS keys,
           count(*) OVER (PARTITION BY sent_day) AS day_objects
    FROM {{decoded_messages}}
    WHERE is_object
)
SELECT sent_day, json_key, count(*) AS with_key, day_objects - count(*) AS without_key,
       json_key IN ('work_year', 'experience_level', 'employment_type', 'job_title', 'salary',
                    'salary_currency', 'salary_in_usd', 'employee_residence', 'remote_ratio',
                    'company_location', 'company_size') AS is_expected
FROM (SELECT sent_day, day_objects, unnest(keys) AS json_key FROM objects)
GROUP BY sent_day, day_objects, json_key
