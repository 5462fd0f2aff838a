SELECT day,
    (row_number() OVER (PARTITION BY day ORDER BY sum(steps_count) DESC, account))::INT AS place,
    account, sum(steps_count)::BIGINT AS total_steps, count(*) OVER (PARTITION BY day) AS n_accounts
FROM usable
WHERE steps_count IS NOT NULL
GROUP BY day, account
QUALIFY place <= 10
