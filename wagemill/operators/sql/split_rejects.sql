SELECT reason, bad_field, count(*) AS deliveries FROM {{typed_messages}} GROUP BY ALL
