SELECT own.account, to_timestamp(own.slot) AS slot_start, round(own.sensor_mean, 6) AS level,
    bool_or(round(later.sensor_mean, 6) < 70) AS went_low
FROM slots AS own
JOIN slots AS later
    ON later.account = own.account AND later.slot BETWEEN own.slot + 300 AND own.slot + 1800
WHERE own.day >= DATE '2025-03-05'
    AND round(own.sensor_mean, 6) >= 70 AND later.sensor_mean IS NOT NULL
GROUP BY own.account, own.slot, own.sensor_mean
