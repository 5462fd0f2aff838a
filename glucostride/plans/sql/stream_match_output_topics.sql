SELECT step.message_id AS step_id, reply.message_id AS recommendation_id, step.account,
    step.total_steps AS steps_10m, avg_glucose, recommendation = '' AS refused
FROM valid_steps AS step
LEFT JOIN valid_recommendations AS reply ON reply.account = step.account
    AND abs(epoch_us(reply.publish_time) - epoch_us(step.publish_time)) <= 300 * 1000000
