WITH categories AS (
    SELECT origin,
           unnest(['experience_level', 'employment_type', 'company_location', 'company_size',
                   'remote_category', 'company_region']) AS feature,
           unnest([x_experience_level::VARCHAR, x_employment_type::VARCHAR,
                   x_company_location::VARCHAR, x_company_size::VARCHAR, remote_category,
                   company_region]) AS category
    FROM {{model_rows}}
    WHERE origin <> 'log'
), counts AS (
    SELECT feature, count(*) FILTER (origin = 'salary') AS s,
           count(*) FILTER (origin = 'request') AS r
    FROM categories
    GROUP BY feature, category
), shares AS (
    SELECT *, (s + 0.5) / sum(s + 0.5) OVER (PARTITION BY feature) AS p,
           (r + 0.5) / sum(r + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, count(*) AS categories, CAST(sum(s) AS BIGINT) AS salary_rows,
       CAST(sum(r) AS BIGINT) AS request_rows, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY feature
