-- Readings with an account and a plausible time. `slot` starts their 5-minute window.
usable AS (
    SELECT account, epoch_time, steps_count, received_at,
        CASE WHEN isfinite(glucose_level) THEN glucose_level END AS glucose_level,
        floor(epoch_time)::BIGINT // 300 * 300 AS slot,
        DATE '1970-01-01' + (slot // 86400)::INT AS day
    FROM readings
    WHERE account IS NOT NULL AND epoch_time >= 0 AND epoch_time < 4102444800
),

slots AS (
    SELECT account, slot, day, sum(steps_count)::BIGINT AS steps,
        avg(glucose_level) AS mean, round(mean, 6) AS level,
        avg(glucose_level) FILTER (glucose_level BETWEEN 20 AND 600) AS sensor_mean
    FROM usable
    GROUP BY account, slot, day
),

glucose_slots AS (
    SELECT *, CASE WHEN level < 70 THEN 'low' WHEN level > 180 THEN 'high' ELSE 'normal' END AS band
    FROM slots
    WHERE level IS NOT NULL
),

-- Each reading in its three 15-minute windows. `ending` is the window's end in epoch seconds.
windowed AS (
    SELECT *, unnest([slot + 300, slot + 600, slot + 900]) AS ending FROM usable
),

summaries AS (
    SELECT account, ending, to_timestamp(ending) AS window_end,
        coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
        coalesce(avg(glucose_level), 0) AS avg_glucose,
        round(avg_glucose, 6) AS level
    FROM windowed
    GROUP BY account, ending
),

record_files AS (
    SELECT *, object_name[6:] AS file_name,
        split_part(file_name, '_', 2) AS shard,
        split_part(file_name, '_', 3) AS account_offset,
        TRY_CAST(split_part(split_part(file_name, '_', 4), '.', 1) AS BIGINT) AS file_epoch,
        shard || account_offset AS account_id
    FROM bucket_objects
    WHERE regexp_matches(object_name, '^data/records_\d{1,18}_\d{1,18}_\d{1,18}\.gz')
        AND NOT ends_with(object_name, '/')
),

-- All lines and payloads, and what the twice-encoded step messages hold.
texts AS (
    SELECT raw_line AS text FROM record_lines
    UNION SELECT payload FROM announcements
    UNION SELECT payload FROM recommendation_messages
    UNION SELECT payload FROM step_messages
    UNION SELECT try(payload ->> '$') FROM step_messages
),

-- The texts that are strict JSON. DuckDB alone would accept NaN, Infinity and trailing commas.
documents AS MATERIALIZED (
    SELECT text, try(json_type(text)) AS kind
    FROM texts
    WHERE json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),

-- The top-level fields of JSON objects; of a repeated name, the last.
fields AS (
    SELECT text, key AS name, type,
        CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS as_string,
        CASE WHEN type LIKE '%BIGINT' THEN TRY_CAST(value ->> '$' AS BIGINT) END AS as_integer,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(TRY_CAST(value ->> '$' AS DOUBLE))
            THEN TRY_CAST(value ->> '$' AS DOUBLE) END AS as_number
    FROM documents, json_each(text)
    WHERE kind = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY text, key ORDER BY id DESC) = 1
),

-- Each document with the fields that any kind of line or message has, null where mistyped.
decoded AS (
    SELECT text, kind,
        any_value(as_string) FILTER (name = 'account') AS account,
        any_value(as_number) FILTER (name = 'time') AS epoch_time,
        any_value(as_integer) FILTER (name = 'steps_count') AS steps_count,
        any_value(as_number) FILTER (name = 'glucose_level') AS glucose_level,
        any_value(as_string) FILTER (name = 'account_id') AS account_id,
        any_value(as_string) FILTER (name = 'event_time') AS event_time,
        any_value(as_string) FILTER (name = 'bucket_name') AS bucket_name,
        any_value(as_string) FILTER (name = 'folder_name') AS folder_name,
        any_value(as_string) FILTER (name = 'file_name') AS named_file,
        any_value(as_integer) FILTER (name = 'total_steps') AS total_steps,
        any_value(as_number) FILTER (name = 'avg_glucose') AS avg_glucose,
        any_value(as_string) FILTER (name = 'recommendation') AS recommendation,
        list(name) FILTER (type <> 'NULL') AS given
    FROM documents LEFT JOIN fields USING (text)
    GROUP BY text, kind
),

checked_lines AS (
    SELECT file_name, line_no, raw_line, account, epoch_time, steps_count, glucose_level,
        CASE WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank'
            WHEN kind IS NULL THEN 'bad_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN account IS NULL THEN 'bad_account'
            WHEN epoch_time IS NULL OR epoch_time < 0 OR epoch_time >= 4102444800 THEN 'bad_time'
            WHEN 'steps_count' IN given AND steps_count IS NULL THEN 'bad_steps'
            WHEN 'glucose_level' IN given AND glucose_level IS NULL THEN 'bad_glucose'
        END AS reason
    FROM record_lines LEFT JOIN decoded ON text = raw_line
),

-- For each account and time, the valid line that stands last in the last file.
backfill AS (
    SELECT account, epoch_time, steps_count, glucose_level
    FROM checked_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY account, epoch_time ORDER BY file_name DESC, line_no DESC) = 1
),

checked_announcements AS (
    SELECT message_id, publish_time, payload, account_id, bucket_name, named_file AS file_name,
        folder_name || '/' || named_file AS object_name,
        CASE WHEN event_time NOT LIKE '0000%' AND regexp_full_match(event_time,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN TRY_CAST(regexp_replace(event_time, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
        END AS instant,
        CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN bucket_name IS NULL OR object_name IS NULL THEN 'bad_field'
            WHEN instant IS NULL THEN 'bad_time'
            ELSE 'ok'
        END AS status
    FROM announcements LEFT JOIN decoded ON text = payload
),

valid_announcements AS (
    SELECT message_id, publish_time, bucket_name, object_name, file_name
    FROM checked_announcements
    WHERE status = 'ok'
),

valid_steps AS (
    SELECT DISTINCT message_id, publish_time, account, total_steps, sent.kind = 'VARCHAR' AS twice
    FROM step_messages
    JOIN documents AS sent ON sent.text = payload
    JOIN decoded ON decoded.text = if(sent.kind = 'VARCHAR', try(payload ->> '$'), payload)
    WHERE account IS NOT NULL AND total_steps IS NOT NULL
),

valid_recommendations AS (
    SELECT DISTINCT message_id, publish_time, account, total_steps, avg_glucose, recommendation,
        CASE WHEN avg_glucose = 0 THEN 'none' WHEN avg_glucose < 70 THEN 'low'
            WHEN avg_glucose > 140 THEN 'high' ELSE 'in_range' END AS band
    FROM recommendation_messages JOIN decoded ON text = payload
    WHERE account IS NOT NULL AND total_steps IS NOT NULL
        AND avg_glucose IS NOT NULL AND recommendation IS NOT NULL
)
