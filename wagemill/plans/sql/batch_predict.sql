SELECT request_id, predicted_salary, error,
       CAST(CASE WHEN error IS NULL THEN json_object('predicted_salary', predicted_salary)
                 ELSE json_object('error', error) END AS VARCHAR) AS reply
FROM {{answered_requests}}
