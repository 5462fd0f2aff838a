SELECT account, to_timestamp(start) AS window_start, to_timestamp(start + 600) AS window_end,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    json_object('account', account, 'total_steps', total_steps)::VARCHAR AS payload
FROM (SELECT *, slot // 600 * 600 AS start FROM usable)
GROUP BY account, start
