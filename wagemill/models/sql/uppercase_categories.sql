SELECT company_size AS sent, upper(company_size) AS result, count(*) AS requests
FROM {{well_formed_requests}}
GROUP BY ALL
