SELECT company_location AS sent, company_region AS result, count(*) AS requests
FROM {{model_rows}}
WHERE origin = 'request'
GROUP BY ALL
