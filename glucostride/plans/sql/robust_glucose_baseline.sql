WITH RECURSIVE passes AS (
    SELECT account, count(*) AS n_levels, list(glucose_level) AS kept, 0 AS n_rounds
    FROM usable
    WHERE glucose_level IS NOT NULL
    GROUP BY account
    UNION ALL
    SELECT account, n_levels, list_filter(kept, lambda x: abs(x - mean) <= reach) AS fewer,
        n_rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach FROM passes)
    WHERE n_rounds < 10 AND len(fewer) < len(kept)
)
SELECT account, n_levels, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS baseline, list_stddev_pop(kept) AS spread
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY account)
