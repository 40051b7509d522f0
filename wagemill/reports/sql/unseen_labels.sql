WITH labels AS (
    SELECT received_at, count(*) OVER () AS all_requests,
           unnest(['experience_level', 'employment_type', 'company_size', 'company_location'])
               AS feature,
           unnest([level_label, employment_label, size_label, company_location]) AS label_text
    FROM {{model_rows}}
    WHERE origin = 'request'
)
SELECT feature, label_text, count(*) AS requests, count(*) / all_requests AS request_share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM labels ANTI JOIN label_encoders USING (feature, label_text)
GROUP BY feature, label_text, all_requests
