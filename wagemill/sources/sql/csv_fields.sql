-- The eleven text fields of each CSV record that is neither a header nor empty.
WITH split AS (
    SELECT record_id,
           list_transform(
               regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS f
    FROM salary_csv_records
    WHERE record_no <> 0 AND record_text <> ''
)
SELECT record_id, f[1] AS work_year, f[2] AS experience_level, f[3] AS employment_type,
       f[4] AS job_title, f[5] AS salary, f[6] AS salary_currency, f[7] AS salary_in_usd,
       f[8] AS employee_residence, f[9] AS remote_ratio, f[10] AS company_location,
       f[11] AS company_size
FROM split
