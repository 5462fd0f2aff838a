"""Explicit schemas for JSON payloads and tables. Schema inference is never used."""

# Fields of a record file line and of each message type, in serialization order.
RECORD_FIELDS = {
    "account": "string",
    "time": "double",
    "steps_count": "bigint",
    "glucose_level": "double",
}
ANNOUNCEMENT_FIELDS = {
    "account_id": "string",
    "event_time": "string",
    "bucket_name": "string",
    "folder_name": "string",
    "file_name": "string",
}
STEP_FIELDS = {"account": "string", "total_steps": "bigint"}
RECOMMENDATION_FIELDS = {
    **STEP_FIELDS,
    "avg_glucose": "double",
    "recommendation": "string",
}
ALERT_FIELDS = {
    "account": "string",
    "state": "string",
    "previous_state": "string",
    "avg_glucose": "double",
}

# Input tables.
READINGS = (
    "account string, epoch_time double, steps_count bigint, glucose_level double, "
    "received_at timestamp"
)
RECORD_LINES = "file_name string, line_no bigint, raw_line string"
BUCKET_OBJECTS = (
    "bucket_name string, object_name string, size_bytes bigint, updated_at timestamp, "
    "gz_bytes binary"
)
MESSAGES = "message_id bigint, publish_time timestamp, payload string"
STORED_RECOMMENDATIONS = (
    "account string, window_end timestamp, total_steps bigint, avg_glucose double, "
    "recommendation string, written_at timestamp"
)

# Topic messages, with an optional key and window end, and their underlying broker records.
TOPIC_MESSAGES = f"{MESSAGES}, key string, window_end timestamp"
BROKER_RECORDS = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>, "
    "partition int, offset bigint, timestamp timestamp"
)

# Tables that the monitoring application appends to.
LANDED_READINGS = (
    "message_id bigint, publish_time timestamp, bucket_name string, object_name string, "
    "line_no bigint, account string, epoch_time double, steps_count bigint, "
    "glucose_level double, day date"
)
QUARANTINE = (
    "reason string, message_id bigint, publish_time timestamp, bucket_name string, "
    "object_name string, line_no bigint, raw_text string"
)
REPLIES = (
    "account string, window_end timestamp, total_steps bigint, avg_glucose double, "
    "recommendation string, status string, n_attempts int"
)
