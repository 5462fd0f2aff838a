SELECT account, day,
    avg(glucose_level) FILTER (part = 0) AS mean_00,
    avg(glucose_level) FILTER (part = 1) AS mean_06,
    avg(glucose_level) FILTER (part = 2) AS mean_12,
    avg(glucose_level) FILTER (part = 3) AS mean_18
FROM (SELECT *, slot % 86400 // 21600 AS part FROM usable)
WHERE glucose_level BETWEEN 20 AND 600
GROUP BY account, day
HAVING count(DISTINCT part) = 4
