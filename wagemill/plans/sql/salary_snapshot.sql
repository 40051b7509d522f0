SELECT * EXCLUDE (row_id) REPLACE (CAST(remote_ratio AS DOUBLE) AS remote_ratio)
FROM {{complete_salaries}}
