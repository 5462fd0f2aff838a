WITH runs AS (
    SELECT *, slot - 300 * row_number() OVER (PARTITION BY account, band ORDER BY slot) AS run
    FROM glucose_slots
    WHERE band <> 'normal'
), episodes AS (
    SELECT account, band AS kind, min(slot) AS start, count(*) AS n_slots,
        if(band = 'low', min(level), max(level)) AS extreme_level
    FROM runs
    GROUP BY account, band, run
    HAVING n_slots >= 3
)
SELECT account, to_timestamp(start) AS episode_start,
    to_timestamp(start + 300 * n_slots) AS episode_end, kind, n_slots, extreme_level,
    (
        SELECT coalesce(sum(steps_count), 0)::BIGINT FROM usable
        WHERE usable.account = episodes.account
            AND epoch_time >= start - 3600 AND epoch_time < start
    ) AS steps_before
FROM episodes
