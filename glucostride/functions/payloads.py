"""JSON payloads for topic messages. Each field comes from the column of the same name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride import schemas


def build_announcement_payload() -> Column:
    """Build the payload announcing that a file is ready."""
    return F.to_json(F.struct(*schemas.ANNOUNCEMENT_FIELDS))


def build_step_payload(double_encode: bool = False) -> Column:
    """Build the step count payload. Legacy consumers expect it double-encoded as a JSON string."""
    payload = F.to_json(F.struct(*schemas.STEP_FIELDS))
    return _to_json_string(payload) if double_encode else payload


def build_recommendation_payload() -> Column:
    """Build the payload with a window's step total, average glucose and model response."""
    return F.to_json(F.struct(*schemas.RECOMMENDATION_FIELDS))


def build_alert_payload() -> Column:
    """Build the alert payload for an account whose glucose has become low or high."""
    return F.to_json(F.struct(*schemas.ALERT_FIELDS))


def _to_json_string(text: Column) -> Column:
    """Encode text as a JSON string. `to_json` doesn't accept scalars, so wrap it in an array."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
