SELECT experience_level, job_title, count(salary_in_usd) AS total_jobs,
       avg(salary_in_usd) AS average_salary, count(predicted_salary) AS total_predictions,
       avg(predicted_salary) AS average_prediction,
       average_prediction / nullif(average_salary, 0) AS prediction_ratio
FROM (
    SELECT * FROM {{complete_salaries}} UNION ALL BY NAME SELECT * FROM {{complete_predictions}}
)
GROUP BY experience_level, job_title
