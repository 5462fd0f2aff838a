"""Typed accessors for parsed JSON (Spark's variant type) without type coercion.

Spark's casts would turn the number 7 into the account "7" and the string "12" into 12 steps.
These accessors return null instead, so that fields of the wrong type can be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.functions.measures import finite_or_null


def get_field(document: Column, name: str) -> Column:
    """Return a top-level field, or null if it is missing or the document is not an object."""
    return F.try_variant_get(document, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent and fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double if the result is finite, otherwise null."""
    needs_coercion = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return finite_or_null(F.when(~needs_coercion, value.try_cast("double")))


def is_present(value: Column) -> Column:
    """Return whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)
