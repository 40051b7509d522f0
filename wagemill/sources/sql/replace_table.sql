SELECT * EXCLUDE (remote_ratio, company_size) FROM new_predictions
