SELECT experience_level AS sent,
       CASE experience_level WHEN 'EN' THEN 'Entry' WHEN 'MI' THEN 'Mid' WHEN 'SE' THEN 'Senior'
            WHEN 'EX' THEN 'Executive' ELSE experience_level END AS result,
       count(*) AS requests
FROM {{well_formed_requests}}
GROUP BY ALL
