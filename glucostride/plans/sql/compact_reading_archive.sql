SELECT day, count(*) AS n_rows, count(DISTINCT account) AS n_accounts,
    count(glucose_level) AS n_levels, coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    sum(copies - 1)::BIGINT AS n_removed
FROM (SELECT *, count(*) AS copies FROM usable GROUP BY ALL)
GROUP BY day
