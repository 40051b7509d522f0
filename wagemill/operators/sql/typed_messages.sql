-- Each delivery with its fields in the salary table's types, and why it is rejected, if it is.
WITH parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(work_year, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS year,
           TRY_CAST(regexp_extract(salary, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *$', 1)
                    AS DOUBLE) AS amount,
           TRY_CAST(regexp_extract(salary_in_usd, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS dollars,
           TRY_CAST(regexp_extract(remote_ratio, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS ratio
    FROM {{decoded_messages}}
), judged AS (
    SELECT *,
           CASE WHEN work_year IS NOT NULL AND year IS NULL THEN 'work_year'
                WHEN salary IS NOT NULL AND (amount IS NULL OR isinf(amount)) THEN 'salary'
                WHEN salary_in_usd IS NOT NULL AND dollars IS NULL THEN 'salary_in_usd'
                WHEN remote_ratio IS NOT NULL AND ratio IS NULL THEN 'remote_ratio'
           END AS bad_field
    FROM parsed
)
SELECT topic_partition, msg_offset, sent_at, payload, year AS work_year, experience_level,
       employment_type, job_title, amount AS salary, salary_currency, dollars AS salary_in_usd,
       employee_residence, ratio AS remote_ratio, company_location, company_size,
       CASE WHEN NOT is_object THEN 'not_json_object'
            WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason,
       bad_field
FROM judged
