SELECT * FROM {{complete_salaries}}
