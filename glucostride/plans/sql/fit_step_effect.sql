WITH examples AS (
    SELECT own.account, coalesce(own.steps, 0) / 1000 AS x, later.sensor_mean - own.sensor_mean AS y
    FROM slots AS own
    JOIN slots AS later ON later.account = own.account AND later.slot = own.slot + 1800
    WHERE y IS NOT NULL
)
SELECT account, count(*) AS n_examples, regr_intercept(y, x) AS intercept,
    regr_slope(y, x) AS change_per_1000_steps
FROM examples
GROUP BY account
HAVING n_examples >= 12 AND count(DISTINCT x) > 1
