SELECT * FROM {{cast_csv_records}} WHERE COLUMNS(*) IS NOT NULL
