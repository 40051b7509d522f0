-- Each delivery with its keys and its eleven values as text; of a repeated key, the last.
-- DuckDB also takes bare NaN, Infinity and trailing commas, which standard JSON does not.
WITH checked AS (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
                THEN payload END AS doc
    FROM salary_messages
), entries AS (
    SELECT *, list_reverse(json_keys(doc)) AS k, list_reverse(json_extract_string(doc, '$.*')) AS v
    FROM checked
)
SELECT topic_partition, msg_offset, sent_at, payload, k AS json_keys, doc IS NOT NULL AS is_object,
       v[list_position(k, 'work_year')] AS work_year,
       v[list_position(k, 'experience_level')] AS experience_level,
       v[list_position(k, 'employment_type')] AS employment_type,
       v[list_position(k, 'job_title')] AS job_title,
       v[list_position(k, 'salary')] AS salary,
       v[list_position(k, 'salary_currency')] AS salary_currency,
       v[list_position(k, 'salary_in_usd')] AS salary_in_usd,
       v[list_position(k, 'employee_residence')] AS employee_residence,
       v[list_position(k, 'remote_ratio')] AS remote_ratio,
       v[list_position(k, 'company_location')] AS company_location,
       v[list_position(k, 'company_size')] AS company_size
FROM entries
