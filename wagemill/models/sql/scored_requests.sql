-- The requests that get a prediction, with their features.
SELECT * FROM {{model_rows}} WHERE origin = 'request' AND work_year IS NOT NULL
