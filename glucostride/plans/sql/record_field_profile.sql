SELECT name AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS n_lines, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file
FROM record_lines JOIN fields ON text = raw_line
GROUP BY field_name, json_type
