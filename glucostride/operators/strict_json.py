"""Strict JSON parsing: exactly one value per input string, with no type coercion.

Spark's `from_json` is fast but permissive: it ignores trailing text and coerces the number 7 to
the account "7". The variant type preserves JSON types, at three times the cost. A regular
expression therefore routes input with the expected layout to a `from_json` fast path, and the few
remaining rows fall back to variant parsing. Both paths produce the same result.

Spark's parser also rejects valid JSON that is deeply nested, very long or has duplicate keys. Only
rejected input that may match these cases is sent to Python, which reduces it to a parsable form.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from glucostride.functions import json_outline
from glucostride.functions.json_outline import STRING_PATTERN
from glucostride.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_field,
)

# JSON integer syntax, limited to 18 digits to prevent overflow.
_INTEGER = r"-?(?:0|[1-9]\d{0,17})"
_SPACE = r"[ \t\r\n]*"

_FAST_PATH_PATTERNS = {
    "string": STRING_PATTERN,
    "bigint": rf"(?:{_INTEGER}|null)",
    "double": rf"(?:{_INTEGER}(?:\.\d{{1,30}})?|null)",
}
_ACCESSOR = {"string": as_string, "bigint": as_integer, "double": as_number}
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_REDUCED_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("long_names", _STRING_MAP_TYPE),
        ("long_strings", _STRING_MAP_TYPE),
    ]
)


def with_fields(df: DataFrame, text: Column, fields: dict[str, str]) -> DataFrame:
    """Extract `fields` from the JSON object in `text`, using null for any type mismatch.

    Rows with a missing or mistyped field also get `json` for diagnosing the error: a variant of
    the top-level value, or null if the input is not exactly one strict JSON value.
    """
    members_pattern = ", ?".join(
        f'"{name}": ?{_FAST_PATH_PATTERNS[dtype]}' for name, dtype in fields.items()
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    valid_text = F.col("_text")
    fast_path_result = F.col("_usual")
    is_short = F.octet_length(valid_text) < json_outline.MAX_STRING_CHARS
    use_fast_path = is_short & valid_text.rlike(rf"\A\{{{members_pattern}\}}{_SPACE}\z")
    df = df.withColumn("_text", F.try_validate_utf8(text))
    df = df.withColumn("_usual", F.when(use_fast_path, F.from_json(valid_text, schema)))

    def extract_field(name: str, dtype: str) -> Column:
        long_string_fallback = (
            [F.col("_reduced.long_strings")[name]] if dtype == "string" else []
        )
        return F.coalesce(
            fast_path_result[name],
            *long_string_fallback,
            _ACCESSOR[dtype](get_field(F.col("json"), name)),
        )

    df = _with_variant(df, F.when(fast_path_result.isNull(), valid_text))
    field_columns = {name: extract_field(name, dtype) for name, dtype in fields.items()}
    return df.withColumns(field_columns).drop("_text", "_usual", "_reduced")


def with_members(df: DataFrame, text: Column) -> DataFrame:
    """Add `members`, a map of top-level keys to values, or null if `text` is not one JSON object.

    Values are variants that preserve their JSON type. Duplicate keys resolve to the last value.
    """
    parsed = F.try_variant_get("json", "$", "map<string, variant>")
    long_name_members = F.transform_values(
        "_reduced.long_names", lambda _, value: F.try_parse_json(value)
    )
    members = F.when(long_name_members.isNull(), parsed).otherwise(
        F.map_concat(parsed, long_name_members)
    )
    df = _with_variant(df, F.try_validate_utf8(text))
    return df.withColumn("members", members).drop("json", "_reduced")


def unquote_json_string(text: Column) -> Column:
    """Decode `text` if it is exactly one JSON string; otherwise return null."""
    is_string = text.rlike(rf"\A{_SPACE}{STRING_PATTERN}{_SPACE}\z") & F.is_valid_utf8(
        text
    )
    is_long = F.octet_length(text) >= json_outline.MAX_STRING_CHARS
    content = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")[0]
    long_content = _apply_sparse_udf(
        json_outline.decoded, pa.string(), F.when(is_long & is_string, text)
    )
    return F.when(is_long, long_content).when(is_string, content)


def _with_variant(df: DataFrame, text: Column) -> DataFrame:
    """Add the `json` variant, plus `_reduced` for input that exceeds Spark's parser limits.

    The parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel. The sentinel is the second element only
    if the text contains exactly one value.
    """
    sentinel, parsed = F.xxhash64(text), F.col("json")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
    value = F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))
    may_be_valid = (
        F.octet_length(text) >= json_outline.MAX_NUMBER_CHARS
    ) | text.contains("}")
    fallback_text = F.when(parsed.isNull() & may_be_valid, text)
    return (
        df.withColumn("json", wrapped)
        .withColumn(
            "_reduced",
            _apply_sparse_udf(json_outline.reduced, _REDUCED_TYPE, fallback_text),
        )
        .withColumn("json", F.coalesce(value, F.try_parse_json("_reduced.text")))
    )


def _apply_sparse_udf(
    function: Callable[[str], object], return_type: pa.DataType, text: Column
) -> Column:
    """Apply a Python function to a mostly null column as an Arrow UDF, skipping the nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.array(
            [function(text) for text in texts.drop_null().to_pylist()], return_type
        )
        result_indices = pc.subtract(
            pc.cumulative_sum(texts.is_valid().cast("int64")), 1
        )
        return results.take(pc.if_else(texts.is_valid(), result_indices, None))

    return F.arrow_udf(apply, from_arrow_type(return_type))(text)
