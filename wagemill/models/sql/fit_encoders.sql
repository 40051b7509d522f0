SELECT feature, label_text,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY label_text) - 1 AS INTEGER)
           AS label_code
FROM (
    SELECT DISTINCT
           unnest(['experience_level', 'employment_type', 'company_size', 'company_location'])
               AS feature,
           unnest([level_label, employment_label, size_label, company_location]) AS label_text
    FROM {{scored_salaries}}
)
