SELECT *,
    to_json(json_object('account', account, 'total_steps', total_steps)::VARCHAR)::VARCHAR
        AS payload
FROM live_steps
