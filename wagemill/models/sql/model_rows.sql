-- Features and prediction of everything that is scored: requests, complete salary rows and logged
-- requests. The columns that end in _label are normalised, those that start with x_ are encoded.
WITH fields AS (
    SELECT 'request' AS origin, * REPLACE (
        TRY_CAST(regexp_extract(work_year, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS work_year,
        TRY_CAST(regexp_extract(remote_ratio, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                 AS DOUBLE) AS remote_ratio)
    FROM {{well_formed_requests}}
    UNION ALL BY NAME
    SELECT 'salary' AS origin, * FROM {{complete_salaries}}
    UNION ALL BY NAME
    SELECT 'log' AS origin, * RENAME (predicted_salary AS logged_salary) FROM new_predictions
), normalised AS (
    SELECT *,
           CASE WHEN isfinite(remote_ratio) THEN remote_ratio ELSE 0 END AS x_remote_ratio,
           upper(CASE experience_level WHEN 'EN' THEN 'Entry' WHEN 'MI' THEN 'Mid'
                      WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Executive'
                      ELSE experience_level END) AS level_label,
           upper(CASE employment_type WHEN 'Full-time' THEN 'FT' WHEN 'Part-time' THEN 'PT'
                      WHEN 'Freelance' THEN 'FL' WHEN 'Contract' THEN 'CT'
                      ELSE employment_type END) AS employment_label,
           upper(company_size) AS size_label
    FROM fields
), encoded AS (
    SELECT n.*,
           coalesce(level.label_code, -1) AS x_experience_level,
           coalesce(employment.label_code, -1) AS x_employment_type,
           coalesce(location.label_code, -1) AS x_company_location,
           coalesce(size.label_code, -1) AS x_company_size,
           (SELECT arg_max(m, model_id) FROM salary_models AS m) AS model
    FROM normalised AS n
    LEFT JOIN label_encoders AS level
           ON level.feature = 'experience_level' AND level.label_text = level_label
    LEFT JOIN label_encoders AS employment
           ON employment.feature = 'employment_type' AND employment.label_text = employment_label
    LEFT JOIN label_encoders AS location
           ON location.feature = 'company_location' AND location.label_text = company_location
    LEFT JOIN label_encoders AS size
           ON size.feature = 'company_size' AND size.label_text = size_label
)
SELECT * EXCLUDE (model),
       CASE WHEN x_remote_ratio > -1 AND x_remote_ratio <= 0 THEN 'Onsite'
            WHEN x_remote_ratio > 0 AND x_remote_ratio <= 50 THEN 'Hybrid'
            WHEN x_remote_ratio > 50 AND x_remote_ratio <= 100 THEN 'Remote' END AS remote_category,
       CASE WHEN company_location IN ('US', 'CA') THEN 'North America'
            WHEN company_location IN ('GB', 'FR', 'DE', 'ES', 'IT') THEN 'Europe'
            WHEN company_location IN ('IN', 'CN') THEN 'Asia-Pacific'
            WHEN company_location = 'AU' THEN 'Oceania'
            WHEN company_location = 'BR' THEN 'South America' ELSE 'Other' END AS company_region,
       model.intercept + model.w_work_year * work_year
           + model.w_experience_level * x_experience_level
           + model.w_employment_type * x_employment_type + model.w_remote_ratio * x_remote_ratio
           + model.w_company_location * x_company_location
           + model.w_company_size * x_company_size AS predicted_salary
FROM encoded
