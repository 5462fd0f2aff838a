SELECT to_timestamp(ending // 3600 * 3600) AS hour_start, count(*) AS n_calls,
    count(DISTINCT account) AS n_accounts, max(at_once) AS peak_calls,
    count(DISTINCT (total_steps, floor(level))) AS n_inputs
FROM (SELECT *, count(*) OVER (PARTITION BY ending) AS at_once FROM summaries)
GROUP BY hour_start
