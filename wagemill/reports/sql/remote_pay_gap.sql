WITH cells AS (
    SELECT company_location, count(*) FILTER (remote_ratio BETWEEN 51 AND 100) AS remote,
           count(*) FILTER (remote_ratio = 0) AS onsite,
           sum(salary_in_usd) FILTER (remote_ratio BETWEEN 51 AND 100) AS remote_sum,
           avg(salary_in_usd) FILTER (remote_ratio = 0) AS onsite_mean
    FROM {{complete_salaries}}
    GROUP BY company_location, work_year, experience_level, job_title
)
SELECT company_location, count(*) AS matched_cells, CAST(sum(remote) AS BIGINT) AS remote_jobs,
       CAST(sum(onsite) AS BIGINT) AS onsite_jobs, sum(remote_sum) / sum(remote) AS remote_average,
       sum(onsite_mean * remote) / sum(remote) AS onsite_average,
       CASE WHEN onsite_average > 0 THEN remote_average / onsite_average END AS pay_ratio
FROM cells
WHERE remote > 0 AND onsite > 0
GROUP BY company_location
