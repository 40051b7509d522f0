SELECT request_id, received_at, predicted_salary, error, reason IS NULL AS logged
FROM {{answered_requests}}
