SELECT request_id, received_at, body, reason FROM {{answered_requests}} WHERE reason IS NOT NULL
