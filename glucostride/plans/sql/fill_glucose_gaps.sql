WITH neighbours AS (
    SELECT account, slot, mean,
        lead(slot) OVER in_order AS next_slot, lead(mean) OVER in_order AS next_mean
    FROM glucose_slots
    WINDOW in_order AS (PARTITION BY account ORDER BY slot)
), gaps AS (
    SELECT *, unnest(range(slot + 300, next_slot, 300)) AS gap
    FROM neighbours
    WHERE next_slot - slot <= 1800
)
SELECT account, to_timestamp(slot) AS slot_start, mean AS level, false AS filled FROM glucose_slots
UNION ALL
SELECT account, to_timestamp(gap),
    mean + (next_mean - mean) * (gap - slot) / (next_slot - slot), true
FROM gaps
