WITH marks AS (
    SELECT epoch(TIMESTAMP '2025-03-08 23:00:00')::BIGINT + 60 * range AS mark FROM range(120)
)
SELECT file_name, account_id, to_timestamp(min(mark)) AS announced_at, count(*) AS n_due
FROM record_files
JOIN marks ON file_epoch BETWEEN mark AND mark + 180 AND updated_at <= to_timestamp(mark)
WHERE bucket_name = 'wearable-feed' AND shard IN (SELECT range::VARCHAR FROM range(32))
GROUP BY file_name, account_id
