SELECT count(*) AS source_rows FROM job_salaries
