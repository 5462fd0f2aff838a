-- The recording comes in four batches of about equally many readings, cut between minutes.
WITH arrivals AS (
    SELECT *, (rank() OVER (ORDER BY floor(epoch(received_at) / 60)) - 1) * 4 // count(*) OVER ()
        AS batch
    FROM usable
), newest AS (
    SELECT batch, slot, account, max(epoch_time) AS time FROM arrivals GROUP BY ALL
), agreed AS (
    SELECT batch, floor(min(time)) AS time
    FROM newest
    JOIN (SELECT batch, count(DISTINCT account) AS n FROM newest GROUP BY batch) USING (batch)
    GROUP BY batch, slot, n
    HAVING count(*) >= greatest(3, n / 4)
), clocks AS (
    SELECT later.batch, coalesce(max(time), 0) AS clock
    FROM range(4) AS later(batch) LEFT JOIN agreed ON agreed.batch < later.batch
    GROUP BY later.batch
)
SELECT account, to_timestamp(ending) AS window_end,
    coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
    coalesce(avg(glucose_level), 0) AS avg_glucose
FROM (SELECT *, unnest([slot + 300, slot + 600, slot + 900]) AS ending FROM arrivals)
JOIN clocks USING (batch)
WHERE clock < ending + 300
GROUP BY account, ending
