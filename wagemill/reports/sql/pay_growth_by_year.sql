WITH yearly AS (
    SELECT experience_level, job_title, work_year, count(*) AS total_jobs,
           avg(salary_in_usd) AS average_salary
    FROM {{complete_salaries}}
    GROUP BY ALL
)
SELECT this.*, coalesce(last.total_jobs, 0) AS previous_jobs,
       last.average_salary AS previous_average,
       CASE WHEN last.average_salary > 0 THEN this.average_salary / last.average_salary END
           AS growth_factor
FROM yearly AS this
LEFT JOIN yearly AS last
       ON last.experience_level = this.experience_level AND last.job_title = this.job_title
      AND last.work_year = this.work_year - 1
