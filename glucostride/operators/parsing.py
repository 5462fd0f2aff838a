"""Strict parsers for record lines and the three message types.

Malformed input never fails a job, and values are never coerced. Each parser preserves all input
rows and columns, adds the parsed fields and a validation result, and supports both batch and
streaming DataFrames.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.json_values import get_field, is_present, json_type
from glucostride.functions.measures import is_blank
from glucostride.operators.strict_json import unquote_json_string, with_fields
from glucostride.schemas import (
    ANNOUNCEMENT_FIELDS,
    RECOMMENDATION_FIELDS,
    RECORD_FIELDS,
    STEP_FIELDS,
)

READING_COLUMNS = ("account", "epoch_time", "steps_count", "glucose_level")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` as a reading and add a rejection `reason`, null for valid lines."""
    parsed = with_fields(lines, F.col("raw_line"), RECORD_FIELDS)
    parsed = parsed.withColumnRenamed("time", "epoch_time").withColumn(
        "reason", line_reject_reason()
    )
    return _with_pushdown_barrier(parsed, lines.columns, [*READING_COLUMNS, "reason"])


def line_reject_reason() -> Column:
    """Return the first validation error for `raw_line`, or null if it is valid.

    Requires the parsed `json` and reading columns.
    """
    document = F.col("json")
    raw_line = F.col("raw_line")

    def has_type_mismatch(name: str) -> Column:
        return F.col(name).isNull() & is_present(get_field(document, name))

    # A line with an account must be a JSON object, so valid lines skip these more expensive checks.
    missing_account_reason = (
        F.when(~F.is_valid_utf8(raw_line), "bad_encoding")
        .when(is_blank(raw_line), "blank")
        .when(document.isNull(), "bad_json")
        .when(json_type(document) != "object", "not_object")
        .otherwise("bad_account")
    )
    return (
        F.when(F.col("account").isNull(), missing_account_reason)
        .when(~epoch.is_plausible(F.col("epoch_time")).eqNullSafe(True), "bad_time")
        .when(has_type_mismatch("steps_count"), "bad_steps")
        .when(has_type_mismatch("glucose_level"), "bad_glucose")
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parse record lines and return only the valid readings."""
    return (
        parse_lines(lines).filter(F.col("reason").isNull()).drop("raw_line", "reason")
    )


def parse_announcements(messages: DataFrame) -> DataFrame:
    """Parse "file is ready" messages into `event_time` and the referenced object's location.

    `status` is 'ok', 'bad_json', 'bad_field' or 'bad_time'. Parsed fields are null unless 'ok'.
    """
    derived_columns = {
        "event_time": epoch.parse_iso_timestamp(F.col("event_time")),
        "object_name": F.concat("folder_name", F.lit("/"), "file_name"),
    }
    missing_object_reason = F.when(
        json_type(F.col("json")) == "object", "bad_field"
    ).otherwise("bad_json")
    status = (
        F.when(
            F.col("bucket_name").isNull() | F.col("object_name").isNull(),
            missing_object_reason,
        )
        .when(F.col("event_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    fields = {
        name: F.when(F.col("status") == "ok", F.col(name))
        for name in (
            "account_id",
            "event_time",
            "bucket_name",
            "object_name",
            "file_name",
        )
    }
    parsed = with_fields(messages, F.col("payload"), ANNOUNCEMENT_FIELDS).withColumns(
        derived_columns
    )
    parsed = parsed.withColumn("status", status).withColumns(fields)
    return _with_pushdown_barrier(parsed, messages.columns, ["status", *fields])


def valid_announcements(messages: DataFrame) -> DataFrame:
    """Parse announcements and return only the valid ones."""
    return parse_announcements(messages).filter(F.col("status") == "ok").drop("status")


def parse_step_messages(messages: DataFrame) -> DataFrame:
    """Parse step messages. `encoding` is 'single', 'double', or 'invalid' with null fields."""
    unwrapped = messages.withColumn("inner", unquote_json_string(F.col("payload")))
    parsed = with_fields(unwrapped, F.coalesce("inner", "payload"), STEP_FIELDS)
    is_valid = _all_not_null(STEP_FIELDS)
    encoding = F.when(F.col("inner").isNull(), "single").otherwise("double")
    fields = {
        "encoding": F.when(is_valid, encoding).otherwise("invalid"),
        **{name: F.when(is_valid, F.col(name)) for name in STEP_FIELDS},
    }
    return _with_pushdown_barrier(
        parsed.withColumns(fields), messages.columns, list(fields)
    )


def valid_step_messages(messages: DataFrame) -> DataFrame:
    """Parse step messages and return the valid ones without the raw payload."""
    valid_messages = parse_step_messages(messages).filter(
        F.col("encoding") != "invalid"
    )
    return valid_messages.drop("payload", "encoding")


def parse_recommendation_messages(messages: DataFrame) -> DataFrame:
    """Parse recommendation messages. `valid` is true if all four parsed fields are non-null."""
    parsed = with_fields(messages, F.col("payload"), RECOMMENDATION_FIELDS)
    parsed = parsed.withColumn("valid", _all_not_null(RECOMMENDATION_FIELDS))
    return _with_pushdown_barrier(
        parsed, messages.columns, [*RECOMMENDATION_FIELDS, "valid"]
    )


def valid_recommendation_messages(messages: DataFrame) -> DataFrame:
    """Parse recommendation messages and return the valid ones without the raw payload."""
    return (
        parse_recommendation_messages(messages).filter("valid").drop("payload", "valid")
    )


def _all_not_null(column_names: Iterable[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def _with_pushdown_barrier(
    df: DataFrame, input_columns: Sequence[str], parsed_columns: Sequence[str]
) -> DataFrame:
    """Pass the parsed columns through a single-row generator to block predicate pushdown.

    Otherwise Spark would duplicate the parsing expressions in every filter on a parsed column.
    """
    return df.select(*input_columns, F.inline(F.array(F.struct(*parsed_columns))))
