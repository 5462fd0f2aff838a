SELECT file_name, account,
    split_part(file_name, '_', 2) || split_part(file_name, '_', 3) AS file_account,
    count(*) AS n_lines, min(line_no) AS first_line_no,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    (sum(count(*)) OVER (PARTITION BY file_name))::BIGINT AS n_file_lines
FROM checked_lines
WHERE reason IS NULL AND regexp_matches(file_name, '^records_\d{1,18}_\d{1,18}_\d{1,18}\.gz')
GROUP BY file_name, account
QUALIFY account <> file_account
