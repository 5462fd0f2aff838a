SELECT bucket_name, file_name, shard::BIGINT AS shard, account_offset::BIGINT AS account_offset,
    file_epoch, account_id, size_bytes, updated_at
FROM record_files
