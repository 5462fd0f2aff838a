WITH choices AS (
    SELECT window_seconds, unnest([0, 60, 300, 900, 3600]) AS lateness_seconds
    FROM (VALUES (300), (600)) AS sizes(window_seconds)
), judged AS (
    SELECT *, (slot // window_seconds + 1) * window_seconds AS ending,
        received_at >= to_timestamp(ending + lateness_seconds) AS dropped
    FROM (SELECT *, unnest([300, 600]) AS window_seconds FROM usable)
    JOIN choices USING (window_seconds)
), account_windows AS (
    SELECT window_seconds, lateness_seconds, count(*) AS held, count(*) FILTER (dropped) AS lost,
        sum(steps_count) FILTER (dropped) AS steps
    FROM judged
    GROUP BY window_seconds, lateness_seconds, account, ending
)
SELECT window_seconds, lateness_seconds, coalesce(sum(held), 0)::BIGINT AS n_readings,
    coalesce(sum(lost), 0)::BIGINT AS n_dropped, coalesce(sum(steps), 0)::BIGINT AS steps_dropped,
    count(held) AS n_windows, count(*) FILTER (lost > 0) AS n_windows_hit,
    count(*) FILTER (lost = held) AS n_windows_lost
FROM choices LEFT JOIN account_windows USING (window_seconds, lateness_seconds)
GROUP BY window_seconds, lateness_seconds
