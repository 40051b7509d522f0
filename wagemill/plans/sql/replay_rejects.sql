-- A number is valid only if all of its commas are thousands separators, so they go all or none.
WITH quarantined AS (
    SELECT * FROM {{decoded_messages}}
    SEMI JOIN (SELECT * FROM {{typed_messages}} WHERE reason IS NOT NULL)
    USING (topic_partition, msg_offset)
), bare AS (
    SELECT *, regexp_replace(
                  nullif(trim(COLUMNS('^(work_year|salary|salary_in_usd|remote_ratio)$'), ' '), ''),
                  '^\$|%$', '', 'g') AS 'bare_\1'
    FROM quarantined
), tidied AS (
    SELECT *, CASE WHEN regexp_matches(COLUMNS('^bare_(.*)'), '(^|\D),|,\d{0,2}(\D|$)|,\d{4}')
                   THEN ',' ELSE replace(COLUMNS('^bare_(.*)'), ',', '') END AS 'tidy_\1'
    FROM bare
), parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(tidy_work_year, whole, 1) AS BIGINT) AS year,
           TRY_CAST(regexp_extract(tidy_salary, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *$', 1)
                    AS DOUBLE) AS amount,
           TRY_CAST(regexp_extract(tidy_salary_in_usd, whole, 1) AS BIGINT) AS dollars,
           TRY_CAST(regexp_extract(tidy_remote_ratio, whole, 1) AS INTEGER) AS ratio
    FROM (SELECT *, '^ *([+-]?\d+) *(\.\d+)?$' AS whole FROM tidied)
), judged AS MATERIALIZED (
    SELECT *,
           CASE WHEN NOT is_object THEN 'not_json_object'
                WHEN tidy_work_year IS NOT NULL AND year IS NULL
                  OR tidy_salary IS NOT NULL AND (amount IS NULL OR isinf(amount))
                  OR tidy_salary_in_usd IS NOT NULL AND dollars IS NULL
                  OR tidy_remote_ratio IS NOT NULL AND ratio IS NULL THEN 'bad_number'
                ELSE 'replayed' END AS outcome
    FROM parsed
)
SELECT topic_partition, msg_offset, outcome, year AS work_year, experience_level, employment_type,
       job_title, amount AS salary, salary_currency, dollars AS salary_in_usd, employee_residence,
       ratio AS remote_ratio, company_location, company_size
FROM judged WHERE outcome = 'replayed'
UNION ALL BY NAME
SELECT topic_partition, msg_offset, outcome FROM judged WHERE outcome <> 'replayed'
