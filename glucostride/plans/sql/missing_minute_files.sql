WITH covered AS (
    SELECT DISTINCT shard, account_offset, file_epoch // 60 AS number
    FROM record_files
    WHERE bucket_name = 'wearable-feed' AND file_epoch < 4102444800
)
SELECT shard, account_offset, to_timestamp((number + 1) * 60) AS gap_start,
    to_timestamp(lead(number) OVER device * 60) AS gap_end,
    lead(number) OVER device - number - 1 AS n_minutes
FROM covered
WINDOW device AS (PARTITION BY shard, account_offset ORDER BY number)
QUALIFY n_minutes > 0
