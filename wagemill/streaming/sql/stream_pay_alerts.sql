SELECT DISTINCT topic_partition, msg_offset, experience_level, job_title, salary_in_usd,
       average_salary,
       CASE WHEN salary_in_usd < average_salary / 4 THEN 'low'
            WHEN salary_in_usd > average_salary * 2 THEN 'high' END AS direction
FROM {{usable_messages}} JOIN {{pay_summary}} USING (experience_level, job_title)
WHERE total_jobs >= 20 AND direction IS NOT NULL
