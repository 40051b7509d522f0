SELECT request_id, error FROM {{parsed_requests}}
