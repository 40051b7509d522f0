SELECT employment_type AS sent,
       CASE employment_type WHEN 'Full-time' THEN 'FT' WHEN 'Part-time' THEN 'PT'
            WHEN 'Freelance' THEN 'FL' WHEN 'Contract' THEN 'CT' ELSE employment_type END AS result,
       count(*) AS requests
FROM {{well_formed_requests}}
GROUP BY ALL
