SELECT 'all_data' AS snapshot_name, (SELECT count(*) FROM job_salaries) AS input_rows,
       count(*) AS written_rows, coalesce(sum(CAST(salary_in_usd AS DOUBLE)), 0) AS usd_total
FROM {{complete_salaries}}
UNION ALL
SELECT 'prediction_data', (SELECT count(*) FROM new_predictions), count(*),
       coalesce(sum(predicted_salary), 0)
FROM {{complete_predictions}}
UNION ALL
SELECT 'transformed_data', CAST(sum(total_jobs) AS BIGINT), count(*), sum(average_salary)
FROM {{pay_summary}}
