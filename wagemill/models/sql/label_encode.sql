SELECT company_location AS sent, x_company_location AS result, count(*) AS requests
FROM {{model_rows}}
WHERE origin = 'request'
GROUP BY ALL
