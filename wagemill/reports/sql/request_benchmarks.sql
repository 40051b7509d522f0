WITH peers AS (
    SELECT level_label, job_title, company_location, count(*) AS n, median(salary_in_usd) AS pay,
           grouping(level_label, job_title, company_location) AS dropped
    FROM {{scored_salaries}}
    GROUP BY ROLLUP (level_label, job_title, company_location)
    HAVING n >= 10 OR dropped = 7
)
SELECT request_id,
       CASE WHEN place.n IS NOT NULL THEN 'location' WHEN title.n IS NOT NULL THEN 'title'
            WHEN level.n IS NOT NULL THEN 'level' ELSE 'all' END AS basis,
       coalesce(place.n, title.n, level.n, (SELECT n FROM peers WHERE dropped = 7)) AS peer_count,
       coalesce(place.pay, title.pay, level.pay, (SELECT pay FROM peers WHERE dropped = 7))
           AS median_salary
FROM {{model_rows}} AS asked
LEFT JOIN (FROM peers WHERE dropped = 0) AS place USING (level_label, job_title, company_location)
LEFT JOIN (FROM peers WHERE dropped = 1) AS title USING (level_label, job_title)
LEFT JOIN (FROM peers WHERE dropped = 3) AS level USING (level_label)
WHERE origin = 'request'
