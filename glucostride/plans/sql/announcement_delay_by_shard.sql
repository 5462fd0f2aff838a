WITH messages AS (
    SELECT DISTINCT message_id, TRY_CAST(split_part(file_name, '_', 2) AS BIGINT) AS shard,
        TRY_CAST(split_part(split_part(file_name, '_', 4), '.', 1) AS BIGINT) AS file_epoch,
        floor(epoch(publish_time))::BIGINT - file_epoch AS delay,
        floor(epoch(publish_time) / 60)::BIGINT * 60 AS mark
    FROM valid_announcements
    WHERE regexp_matches(file_name, '^records_\d{1,18}_\d{1,18}_\d{1,18}\.gz')
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY shard ORDER BY delay) AS share FROM messages
)
SELECT shard, count(*) AS n_messages, min(delay) AS min_delay,
    min(delay) FILTER (share >= 0.5) AS p50_delay, min(delay) FILTER (share >= 0.95) AS p95_delay,
    max(delay) AS max_delay,
    count(*) FILTER (file_epoch NOT BETWEEN mark AND mark + 180) AS n_not_fresh
FROM ranked
GROUP BY shard
