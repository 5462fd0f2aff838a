"""Recover readings from quarantined lines containing arrays, concatenated objects or wrong types."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.json_outline import NUMBER_PATTERN, parse_concatenated_values
from glucostride.functions.json_values import as_string, get_field
from glucostride.functions.measures import finite_or_null
from glucostride.jobs.archive import LINE_KEY
from glucostride.operators.parsing import READING_COLUMNS, line_reject_reason
from glucostride.operators.readings import with_day
from glucostride.operators.strict_json import with_fields
from glucostride.schemas import RECORD_FIELDS
from glucostride.sources.table import Table
from glucostride.workspace import materialize

# Timestamps at or above this value are interpreted as milliseconds.
_MIN_EPOCH_MILLIS = 1_000_000_000_000
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"


def recover_lines(quarantine: Table, recovered: Table) -> None:
    """Repair quarantined lines and idempotently upsert the valid readings into `recovered`.

    A line is removed from quarantine only after all of its parts have been written.
    """
    lines = quarantine.read()
    parts = materialize(repair_lines(lines))
    is_valid = F.col("reason").isNull()
    recovered.upsert(
        with_day(parts.filter(is_valid).drop("reason")), [*LINE_KEY, "part_no"]
    )
    fully_recovered = (
        parts.groupBy(*LINE_KEY)
        .agg(F.bool_and(is_valid).alias("whole"))
        .filter("whole")
    )
    quarantine.replace(lines.join(fully_recovered, LINE_KEY, "left_anti"))


def repair_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that contain a single JSON array, or only JSON objects, into one row per part.

    Quoted numbers are cast, and ISO or millisecond timestamps are converted to epoch seconds. No
    other repairs are attempted. `reason` holds a part's rejection reason, or null if it is valid.
    """
    raw_parts = F.arrow_udf(_split_lines, "array<string>")("raw_line")
    parts = lines.select(
        *LINE_KEY, F.posexplode(raw_parts).alias("position", "raw_line")
    )
    iso_seconds = (
        F.unix_micros(epoch.parse_iso_timestamp(_get_string_field("time")))
        / epoch.MICROS_PER_SECOND
    )
    time = F.coalesce(
        "time", _parse_quoted_number("time", NUMBER_PATTERN, "double"), iso_seconds
    )
    repaired_columns = {
        "epoch_time": F.when(time >= _MIN_EPOCH_MILLIS, time / 1_000).otherwise(time),
        "steps_count": F.coalesce(
            "steps_count",
            _parse_quoted_number("steps_count", _INTEGER_PATTERN, "bigint"),
        ),
        "glucose_level": F.coalesce(
            "glucose_level",
            finite_or_null(
                _parse_quoted_number("glucose_level", NUMBER_PATTERN, "double")
            ),
        ),
    }
    return (
        with_fields(parts, F.col("raw_line"), RECORD_FIELDS)
        .withColumns(repaired_columns)
        .select(
            *LINE_KEY,
            (F.col("position") + 1).alias("part_no"),
            *READING_COLUMNS,
            line_reject_reason().alias("reason"),
        )
    )


def _get_string_field(name: str) -> Column:
    return as_string(get_field(F.col("json"), name))


def _parse_quoted_number(name: str, pattern: str, data_type: str) -> Column:
    return F.when(
        _get_string_field(name).rlike(rf"\A{pattern}\z"),
        _get_string_field(name).try_cast(data_type),
    )


def _split_lines(lines: pa.Array) -> pa.Array:
    return pa.array(
        map(_split_line, lines.cast("binary").to_pylist()), pa.list_(pa.string())
    )


def _split_line(line: bytes | None) -> list[str]:
    try:
        values = parse_concatenated_values((line or b"").decode())
    except UnicodeDecodeError:
        return []
    if len(values) == 1 and values[0].text.startswith("["):
        return [element for _, element in values[0].members]
    objects = [value.text for value in values if value.text.startswith("{")]
    return objects if len(objects) == len(values) else []
