-- The CSV records in the snapshot's types; fractions of integers are cut off, non-numbers null.
WITH parsed AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(work_year, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS work_year,
        TRY_CAST(regexp_extract(salary_in_usd, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT)
            AS salary_in_usd,
        TRY_CAST(regexp_extract(salary, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                 AS DOUBLE) AS salary,
        TRY_CAST(regexp_extract(remote_ratio, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                 AS DOUBLE) AS remote_ratio)
    FROM {{csv_fields}}
)
SELECT * REPLACE (CASE WHEN isfinite(salary) THEN salary END AS salary,
                  CASE WHEN isfinite(remote_ratio) THEN remote_ratio END AS remote_ratio)
FROM parsed
