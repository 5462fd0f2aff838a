WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_name, line_no) AS delivery
    FROM delivered
)
SELECT account, to_timestamp(slot // 600 * 600 + 600) AS window_end,
    coalesce(sum(steps_count), 0)::BIGINT AS steps_delivered,
    coalesce(sum(steps_count) FILTER (delivery = 1), 0)::BIGINT AS steps_once,
    count(*) FILTER (delivery > 1) AS extra_lines
FROM numbered
GROUP BY account, window_end
HAVING extra_lines > 0
