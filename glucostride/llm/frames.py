"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.operators.joins import join_to
from glucostride.session import temporary_defaults
from glucostride.workspace import materialize

# Limit memory use: Spark's default batches of 10,000 documents are copied several times off-heap.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, shuffle files stay on disk until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, freeing upstream shuffle files."""
    with temporary_defaults(
        rows.sparkSession, _LOW_DISK_USAGE_CONF | SMALL_ARROW_BATCHES
    ):
        return materialize(rows)


def bounded_sample(
    rows: DataFrame, max_rows: int, balanced_by: str | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows.

    If `balanced_by` is given, the sample is stratified evenly across that column's values. A row's
    hash approximates its rank, so rows far outside the sample are filtered out before the shuffle,
    regardless of the number of partitions.
    """
    if balanced_by:
        n_distinct = F.count_distinct(F.xxhash64(*rows.columns))
        stratum_sizes = stored(
            rows.groupBy(balanced_by).agg(n_distinct.alias("_rivals"))
        )
        with_sizes = join_to(rows, stratum_sizes, [balanced_by])
    else:
        with_sizes = rows.withColumn("_rivals", F.lit(rows.count()))
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / 2**53
    ranked = with_sizes.select(
        (hash_fraction * F.col("_rivals")).alias("_rank"), *rows.columns
    )
    candidates = ranked.filter(F.col("_rank") < max_rows).distinct()
    return candidates.orderBy(*candidates.columns).limit(max_rows).drop("_rank")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_checksum() -> Column:
    """Return a hash of `text`, used with `doc_id` to disambiguate null or duplicate ids."""
    return F.xxhash64("text")


def anti_join(
    docs: DataFrame, keys_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left anti join `docs` to `keys_df` on `join_keys`, preserving all columns of `docs`."""
    return _filter_by_keys(docs, keys_df, join_keys, "left_anti")


def among(
    docs: DataFrame, keys_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left semi join `docs` to `keys_df` on `join_keys`, preserving all columns of `docs`."""
    return _filter_by_keys(docs, keys_df, join_keys, "left_semi")


def _filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *(join_keys[name].alias(name) for name in join_keys)
    )
    return join_to(keyed_docs, keys_df.select(*join_keys), list(join_keys), how).select(
        "row.*"
    )
