SELECT 'salary_data' AS table_name, (SELECT count(*) FROM job_salaries) AS source_rows,
       count(*) AS snapshot_rows, count(year) AS table_rows, 11 AS column_count,
       CAST(0 AS BIGINT) AS null_cells,
       coalesce(sum(CAST(salary_in_usd AS DOUBLE)) FILTER (year IS NOT NULL), 0) AS usd_total
FROM (SELECT *, TRY_CAST(work_year AS INTEGER) AS year FROM {{complete_salaries}})
UNION ALL
SELECT 'prediction_data', (SELECT count(*) FROM new_predictions), count(*), count(*), 7, 0,
       coalesce(sum(predicted_salary), 0)
FROM {{complete_predictions}}
UNION ALL
SELECT 'transformed_salary_data', (SELECT count(*) FROM job_salaries), count(*), count(*), 7,
       count(*), sum(average_salary)
FROM {{pay_summary}}
