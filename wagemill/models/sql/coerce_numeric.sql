SELECT sent, CASE WHEN isfinite(number) THEN number END AS result, count(*) AS requests
FROM (
    SELECT remote_ratio AS sent,
           TRY_CAST(regexp_extract(sent, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE) AS number
    FROM {{well_formed_requests}}
)
GROUP BY ALL
