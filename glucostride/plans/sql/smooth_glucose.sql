WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT account, slot, mean, row_number() OVER in_order AS number,
        coalesce(slot - lag(slot) OVER in_order > 1800, true) AS starts_run
    FROM glucose_slots
    WINDOW in_order AS (PARTITION BY account ORDER BY slot)
), runs AS (
    SELECT *, mean AS smoothed, 1::BIGINT AS run_position FROM numbered WHERE starts_run
    UNION ALL
    SELECT numbered.*, 0.3 * numbered.mean + 0.7 * smoothed, run_position + 1
    FROM runs JOIN numbered ON numbered.account = runs.account AND numbered.number = runs.number + 1
    WHERE NOT numbered.starts_run
)
SELECT account, to_timestamp(slot) AS slot_start, mean AS level, smoothed, run_position FROM runs
