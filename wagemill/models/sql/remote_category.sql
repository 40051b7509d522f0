SELECT sent,
       CASE WHEN result > -1 AND result <= 0 THEN 'Onsite'
            WHEN result > 0 AND result <= 50 THEN 'Hybrid'
            WHEN result > 50 AND result <= 100 THEN 'Remote' END AS result,
       requests
FROM {{fill_missing}}
