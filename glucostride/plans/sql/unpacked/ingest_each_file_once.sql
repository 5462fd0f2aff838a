SELECT DISTINCT * EXCLUDE (message_id, publish_time, slot) FROM delivered
