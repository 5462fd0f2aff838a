WITH followed AS (
    SELECT reply.message_id, band, recommendation <> '' AS advised,
        reply.total_steps AS steps_before, sum(step.total_steps) AS steps_after
    FROM valid_recommendations AS reply
    LEFT JOIN valid_steps AS step ON step.account = reply.account
        AND step.publish_time > reply.publish_time + INTERVAL 600 SECONDS
        AND step.publish_time <= reply.publish_time + INTERVAL 2400 SECONDS
    GROUP BY ALL
)
SELECT band, advised, count(*) AS n_recommendations, count(steps_after) AS n_followed,
    avg(steps_before) FILTER (steps_after IS NOT NULL) AS avg_steps_before,
    avg(steps_after) AS avg_steps_after
FROM followed
GROUP BY band, advised
