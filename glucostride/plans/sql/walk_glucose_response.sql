WITH runs AS (
    SELECT *, slot - 300 * row_number() OVER (PARTITION BY account ORDER BY slot) AS run
    FROM slots
    WHERE steps >= 300
), walks AS (
    SELECT account, min(slot) AS start, max(slot) + 300 AS ending, sum(steps)::BIGINT AS total_steps
    FROM runs
    GROUP BY account, run
    HAVING count(*) >= 2
)
SELECT account, to_timestamp(start) AS walk_start, to_timestamp(ending) AS walk_end, total_steps,
    (
        SELECT avg(glucose_level) FROM usable
        WHERE usable.account = walks.account AND epoch_time >= start - 900 AND epoch_time < start
    ) AS glucose_before,
    (
        SELECT avg(glucose_level) FROM usable
        WHERE usable.account = walks.account AND epoch_time >= ending AND epoch_time < ending + 1800
    ) AS glucose_after
FROM walks
