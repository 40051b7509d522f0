SELECT * FROM {{cast_predictions}} WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(predicted_salary)
