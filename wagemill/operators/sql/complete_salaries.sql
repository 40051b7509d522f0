-- The salary rows without a null or NaN.
SELECT * FROM job_salaries WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(salary)
