SELECT row_id, work_year, salary_currency, salary, salary_in_usd,
       salary_in_usd / salary AS implied_rate,
       median(salary_in_usd / salary) OVER (PARTITION BY work_year, salary_currency) AS median_rate
FROM job_salaries
WHERE work_year IS NOT NULL AND salary_currency IS NOT NULL
  AND isfinite(salary) AND salary > 0 AND salary_in_usd > 0
QUALIFY implied_rate < 0.9 * median_rate OR implied_rate > 1.1 * median_rate
