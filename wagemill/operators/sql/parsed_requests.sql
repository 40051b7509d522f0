-- Each request with its eight values as text, and an error if it is malformed or lacks a key.
WITH checked AS (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
                THEN body END AS doc
    FROM prediction_requests
), entries AS (
    SELECT *, list_reverse(json_keys(doc)) AS k, list_reverse(json_extract_string(doc, '$.*')) AS v
    FROM checked
)
SELECT request_id, received_at, body,
       v[list_position(k, 'work_year')] AS work_year,
       v[list_position(k, 'experience_level')] AS experience_level,
       v[list_position(k, 'employment_type')] AS employment_type,
       v[list_position(k, 'job_title')] AS job_title,
       v[list_position(k, 'employee_residence')] AS employee_residence,
       v[list_position(k, 'remote_ratio')] AS remote_ratio,
       v[list_position(k, 'company_location')] AS company_location,
       v[list_position(k, 'company_size')] AS company_size,
       CASE WHEN doc IS NULL THEN 'Malformed request'
            ELSE 'Missing field: ' || list_filter(
                ['work_year', 'experience_level', 'employment_type', 'job_title',
                 'employee_residence', 'remote_ratio', 'company_location', 'company_size'],
                lambda name: NOT list_contains(k, name))[1]
       END AS error
FROM entries
