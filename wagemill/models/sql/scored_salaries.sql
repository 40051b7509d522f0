-- The complete salary rows with their features and the prediction of the model in use.
SELECT * FROM {{model_rows}} WHERE origin = 'salary'
