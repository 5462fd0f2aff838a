WITH moves AS (
    SELECT own.account, own.band AS source, later.band AS target
    FROM glucose_slots AS own
    JOIN glucose_slots AS later ON later.account = own.account AND later.slot = own.slot + 300
), bands AS (
    SELECT DISTINCT account, unnest(['low', 'normal', 'high']) AS source FROM moves
), chances AS (
    SELECT account, source, count(target) AS n_moves,
        (count(*) FILTER (target = 'low') + 1) / (n_moves + 3) AS to_low,
        (count(*) FILTER (target = 'high') + 1) / (n_moves + 3) AS to_high
    FROM bands LEFT JOIN moves USING (account, source)
    GROUP BY account, source
), weights AS (
    -- The balance equations of 'low' and 'high', solved by Cramer's rule.
    SELECT account,
        n.to_low * (1 - h.to_high) + h.to_low * n.to_high AS low,
        (1 - l.to_low) * (1 - h.to_high) - h.to_low * l.to_high AS normal,
        n.to_high * (1 - l.to_low) + l.to_high * n.to_low AS high
    FROM chances AS l JOIN chances AS n USING (account) JOIN chances AS h USING (account)
    WHERE l.source = 'low' AND n.source = 'normal' AND h.source = 'high'
)
SELECT account, source AS band, n_moves,
    CASE source WHEN 'low' THEN low WHEN 'high' THEN high ELSE normal END / (low + normal + high)
        AS long_run_share
FROM chances JOIN weights USING (account)
