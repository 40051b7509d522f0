SELECT * EXCLUDE (record_id) FROM {{cast_csv_records}}
