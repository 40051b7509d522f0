SELECT request_id, work_year, x_experience_level AS experience_level,
       x_employment_type AS employment_type, job_title, employee_residence,
       x_remote_ratio AS remote_ratio, x_company_location AS company_location,
       x_company_size AS company_size, alpha_3 AS employee_residence_iso3, remote_category,
       company_region
FROM {{model_rows}}
LEFT JOIN country_codes ON alpha_2 = upper(employee_residence)
WHERE origin = 'request'
