-- The requests that have all eight keys.
SELECT * EXCLUDE (body, error) FROM {{parsed_requests}} WHERE error IS NULL
