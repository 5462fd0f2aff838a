SELECT object_name[6:] AS file_name, line_no, account, epoch_time, steps_count, glucose_level,
    DATE '1970-01-01' + (slot // 86400)::INT AS day
FROM object_readings
WHERE bucket_name = 'wearable-feed' AND regexp_full_match(object_name, 'data/[^/]*\.gz')
