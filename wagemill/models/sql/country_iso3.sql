SELECT employee_residence AS sent, alpha_3 AS result, count(*) AS requests
FROM {{well_formed_requests}} LEFT JOIN country_codes ON alpha_2 = upper(employee_residence)
GROUP BY ALL
