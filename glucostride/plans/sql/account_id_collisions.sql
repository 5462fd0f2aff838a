SELECT account_id, shard, account_offset, count(*) OVER (PARTITION BY account_id) AS n_devices,
    count(*) AS n_files, min(file_epoch) AS first_epoch, max(file_epoch) AS last_epoch
FROM record_files
GROUP BY account_id, shard, account_offset
QUALIFY n_devices > 1
