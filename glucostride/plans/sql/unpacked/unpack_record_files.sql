SELECT bucket_name, object_name, status, n_bytes, n_lines, count(line_no) AS n_valid,
    min(epoch_time) AS first_time, max(epoch_time) AS last_time
FROM record_files
JOIN unpacked_objects USING (bucket_name, object_name)
LEFT JOIN object_readings USING (bucket_name, object_name)
GROUP BY ALL
