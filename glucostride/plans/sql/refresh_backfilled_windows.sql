WITH stored AS (
    SELECT account, slot // 600 * 600 + 600 AS ending,
        coalesce(sum(steps_count), 0)::BIGINT AS old_steps
    FROM usable
    GROUP BY account, ending
), added AS (
    SELECT account, floor(epoch_time)::BIGINT // 600 * 600 + 600 AS ending, count(*) AS n_added,
        coalesce(sum(steps_count), 0)::BIGINT AS steps
    FROM backfill ANTI JOIN usable USING (account, epoch_time)
    GROUP BY account, ending
)
SELECT account, to_timestamp(ending) AS window_end, n_added, old_steps,
    coalesce(old_steps, 0) + steps AS new_steps
FROM added LEFT JOIN stored USING (account, ending)
