WITH errors AS (
    SELECT m.model_id, salary_in_usd,
           m.intercept + m.w_work_year * work_year + m.w_experience_level * x_experience_level
               + m.w_employment_type * x_employment_type + m.w_remote_ratio * x_remote_ratio
               + m.w_company_location * x_company_location + m.w_company_size * x_company_size
               - salary_in_usd AS error
    FROM (
        SELECT *, unnest((SELECT list(saved) FROM salary_models AS saved)) AS m
        FROM {{scored_salaries}}
    )
)
SELECT model_id, count(*) AS scored_rows, avg(error) AS mean_error, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       1 - avg(error * error) / nullif(var_pop(salary_in_usd), 0) AS r2,
       CAST(row_number() OVER (ORDER BY avg(error * error), model_id DESC) AS INTEGER) AS model_rank
FROM errors
GROUP BY model_id
