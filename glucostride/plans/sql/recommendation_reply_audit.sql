SELECT to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS hour_start, band,
    count(*) AS n_messages, count(DISTINCT account) AS n_accounts,
    count(*) FILTER (blank) AS n_empty, n_empty / n_messages AS empty_share,
    avg(length(recommendation)) FILTER (NOT blank) AS avg_length,
    max(length(recommendation)) FILTER (NOT blank) AS max_length
FROM (SELECT *, regexp_full_match(recommendation, '[ \t\r\n]*') AS blank FROM valid_recommendations)
GROUP BY hour_start, band
