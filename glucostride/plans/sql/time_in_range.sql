SELECT account, 5 * count(*) AS monitored_minutes,
    5 * count(*) FILTER (level < 54) AS very_low_minutes,
    5 * count(*) FILTER (level >= 54 AND level < 70) AS low_minutes,
    5 * count(*) FILTER (level BETWEEN 70 AND 180) AS in_range_minutes,
    5 * count(*) FILTER (level > 180 AND level <= 250) AS high_minutes,
    5 * count(*) FILTER (level > 250) AS very_high_minutes,
    in_range_minutes / monitored_minutes AS in_range_share
FROM glucose_slots
GROUP BY account
