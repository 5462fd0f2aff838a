SELECT file_name, line_no, account,
    make_timestamptz(floor(epoch_time)::BIGINT * 1000000 + (epoch_time % 1 * 1000000)::BIGINT)
        AS event_time,
    steps_count, glucose_level
FROM checked_lines
WHERE reason IS NULL
