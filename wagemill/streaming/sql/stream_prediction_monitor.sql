WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at, 'UTC') - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM {{scored_requests}}
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, company_region,
       count(*) AS predictions, avg(predicted_salary) AS average_prediction,
       min(predicted_salary) AS min_prediction, max(predicted_salary) AS max_prediction,
       count(*) FILTER (
           -1 IN (x_experience_level, x_employment_type, x_company_location, x_company_size)
       ) AS with_unknown_label
FROM placed
GROUP BY window_start, company_region
