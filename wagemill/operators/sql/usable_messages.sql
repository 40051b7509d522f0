-- The deliveries that are accepted and have no null or NaN among their fields.
SELECT *
FROM (SELECT * EXCLUDE (payload, reason, bad_field) FROM {{typed_messages}} WHERE reason IS NULL)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(salary)
