SELECT row_id, experience_level, job_title, salary_in_usd,
       p25 - 1.5 * (p75 - p25) AS low_fence, p75 + 1.5 * (p75 - p25) AS high_fence
FROM {{complete_salaries}} JOIN {{pay_bands}} USING (experience_level, job_title)
WHERE total_jobs >= 20 AND (salary_in_usd < low_fence OR salary_in_usd > high_fence)
