SELECT experience_level, CAST(NULL AS VARCHAR) AS employment_type, job_title, average_salary,
       remote_ratio_mean, CAST(total_jobs AS INTEGER) AS total_jobs, company_size
FROM {{pay_summary}}
