SELECT account, to_timestamp(slot // 600 * 600 + 600) AS window_end,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    row_number() OVER (PARTITION BY account ORDER BY window_end) AS account_seq
FROM usable
GROUP BY account, window_end
