SELECT own.account, to_timestamp(own.slot) AS slot_start, own.sensor_mean AS level,
    later.sensor_mean AS actual
FROM slots AS own
JOIN slots AS later ON later.account = own.account AND later.slot = own.slot + 1800
WHERE own.day >= DATE '2025-03-05' AND own.sensor_mean IS NOT NULL AND later.sensor_mean IS NOT NULL
