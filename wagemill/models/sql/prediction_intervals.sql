WITH ranges AS (
    SELECT x_experience_level AS code, count(*) AS calibration_rows,
           quantile_cont(salary_in_usd - predicted_salary, 0.05) AS low,
           quantile_cont(salary_in_usd - predicted_salary, 0.95) AS high
    FROM {{scored_salaries}}
    GROUP BY ROLLUP (x_experience_level)
    HAVING count(*) >= 30 OR x_experience_level IS NULL
), asked AS (
    SELECT request_id, predicted_salary, code
    FROM {{scored_requests}} LEFT JOIN ranges ON code = x_experience_level
)
SELECT request_id, predicted_salary, predicted_salary + low AS low_salary,
       predicted_salary + high AS high_salary, calibration_rows
FROM asked JOIN ranges ON asked.code IS NOT DISTINCT FROM ranges.code
