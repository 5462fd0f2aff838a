SELECT account, epoch_time, steps_count, received_at,
    epoch_us(received_at) // 1000000 - (slot + 300) AS late_seconds,
    received_at >= to_timestamp(slot // 600 * 600 + 600) AS missed_10m,
    least(late_seconds // 300 + 1, 3)::INT AS missed_15m
FROM usable
WHERE received_at >= to_timestamp(slot + 300)
