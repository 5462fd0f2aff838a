SELECT account, slot_start, level, earlier_level,
    CASE WHEN change IS NULL THEN 'unknown'
        WHEN change > 30 THEN 'rising_fast' WHEN change > 15 THEN 'rising'
        WHEN change < -30 THEN 'falling_fast' WHEN change < -15 THEN 'falling'
        ELSE 'steady'
    END AS trend
FROM (
    SELECT own.account, to_timestamp(own.slot) AS slot_start, own.level,
        earlier.level AS earlier_level, round(own.level - earlier.level, 6) AS change
    FROM glucose_slots AS own
    LEFT JOIN glucose_slots AS earlier
        ON earlier.account = own.account AND earlier.slot = own.slot - 900
)
