SELECT alpha_3 AS employee_residence_iso3, count(*) AS total_jobs,
       avg(salary_in_usd) AS average_salary, count(*) FILTER (abroad) AS foreign_jobs,
       avg(salary_in_usd) FILTER (abroad) AS foreign_average,
       avg(salary_in_usd) FILTER (NOT abroad) AS domestic_average
FROM (
    SELECT *, upper(company_location) <> upper(employee_residence) AS abroad
    FROM {{complete_salaries}}
)
LEFT JOIN country_codes ON alpha_2 = upper(employee_residence)
GROUP BY alpha_3
