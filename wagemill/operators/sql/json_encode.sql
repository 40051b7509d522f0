SELECT CAST(to_json(record) AS VARCHAR) AS payload
FROM (SELECT * EXCLUDE (record_id) FROM {{csv_fields}}) AS record
