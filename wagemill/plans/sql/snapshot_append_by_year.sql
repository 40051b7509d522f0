SELECT work_year, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, avg(salary_in_usd) AS average_salary
FROM (
    SELECT work_year, salary_in_usd, false AS added FROM {{complete_salaries}}
    UNION ALL
    SELECT work_year, salary_in_usd, true FROM {{usable_messages}}
)
GROUP BY work_year
