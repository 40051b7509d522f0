-- The logged predictions without a null or NaN.
SELECT * FROM new_predictions WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(predicted_salary)
