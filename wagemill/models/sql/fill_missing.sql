SELECT sent, coalesce(result, 0) AS result, requests FROM {{coerce_numeric}}
