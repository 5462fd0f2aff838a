"""Joins that check sizes before broadcasting and salt hot keys to handle skew.

Spark's built-in skew handling uses compressed sizes, so it misses hot keys whose rows are
duplicates. These joins use row counts instead. All join keys are compared with null-safe equality.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from glucostride import settings
from glucostride.functions.measures import total
from glucostride.workspace import materialize

_WORD_BYTES = 8

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# These limit the hot key broadcast and dimension row replication. Keys outside the hottest ones
# are joined unsalted, and each accounts for less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 100_000


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows round-robin across the shuffle partitions."""
    return df.repartition(settings.shuffle_partitions(df.sparkSession))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    sizes = (_value_bytes(F.col(field.name), field.dataType) for field in df.schema)
    return sum(sizes, F.lit(_WORD_BYTES).cast("bigint"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast limit. Triggers a Spark job."""
    size_bytes = df.agg(total(estimate_row_bytes(df))).first()[0]
    return size_bytes <= settings.max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_to(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` that has at most one row per `key`.

    `how` is 'left', 'left_semi' or 'left_anti'. Broadcasts the dimension if it is small enough,
    and otherwise falls back to `shuffle_join_to`. Both sides may be read twice.
    """
    if fits_broadcast(dimension):
        return _join(facts, F.broadcast(dimension), key, how)
    return shuffle_join_to(facts, dimension, key, how)


def shuffle_join_to(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_to`, for a dimension that grows with the fact table.

    Samples the facts to detect hot keys, then shuffles all facts with those keys salted.
    """
    return _salted_join(facts, dimension, key, how, estimate_key_counts(facts, key))


def estimate_key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Estimate the row `count` per key from a sample sized to detect hot keys."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / settings.max_group_rows(df.sparkSession))
    sample = df.select(*key).sample(fraction, seed=0)
    return sample.groupBy(*key).agg((F.count("*") / fraction).alias("count"))


def look_up(requests: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join `requests` to a much larger `table` that has at most one row per `key`.

    Key statistics take one pass over `requests`, which should be cached or materialized. The table
    scan is pruned to the requested key range, then filtered before any shuffle: by an exact semi
    join if the keys can be broadcast, and otherwise by a broadcast bitmap of their hashes.
    """
    spark = requests.sparkSession
    key_counts = requests.groupBy(*key).count()
    ranges = (F.struct(F.min(name), F.max(name)) for name in key)
    key_stats = key_counts.agg(
        total(estimate_row_bytes(key_counts)), F.max("count"), *ranges
    )
    key_bytes, max_count, *bounds = key_stats.first()
    for name, (lower, upper) in zip(key, bounds):
        table = table.filter(F.col(name).between(lower, upper) | F.col(name).isNull())
    if key_bytes <= settings.max_broadcast_bytes(spark):
        table = _join(table, F.broadcast(key_counts.select(*key)), key, "left_semi")
    else:
        table = _prefilter_by_key_hash(table, key_counts, key)
    if (max_count or 0) <= settings.max_group_rows(spark):
        return _join(requests, table, key, "left")
    return _salted_join(requests, table, key, "left", key_counts)


def _prefilter_by_key_hash(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `table` to the keys in `keys_df`, allowing false positives from hash collisions."""
    n_words = max(
        1, settings.max_broadcast_bytes(table.sparkSession) // (3 * _WORD_BYTES)
    )
    hashed = F.xxhash64(*key)
    word_idx = F.pmod(F.shiftright(hashed, 6), F.lit(n_words))
    bit_idx = hashed.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word_idx == F.col("_word")) & (F.getbit("_bits", bit_idx) == 1)
    return table.join(F.broadcast(bitmap), is_set, "left_semi")


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join with the hot keys in `key_counts` salted, replicating their dimension rows per salt."""
    count = F.col("count")
    limit = settings.max_group_rows(facts.sparkSession)
    # Materialize so both sides of the join use the same salt counts.
    hot_keys = materialize(
        key_counts.filter(count > limit)
        .orderBy(count.desc())
        .limit(_MAX_SALTED_KEYS)
        .select(*key, F.least(F.ceil(count / limit), F.lit(_MAX_SALTS)).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = _join(df, F.broadcast(hot_keys), key, "left")
        return joined.withColumn("_salt", salt).drop("_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads duplicate rows across salts and, unlike rand(), is stable on retry.
    facts = add_salt(
        facts, F.pmod(F.xxhash64(*facts.columns, F.spark_partition_id()), n_salts)
    )
    replicated = add_salt(dimension, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join(facts, replicated, [*key, "_salt"], how).drop("_salt")


def _join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StringType | BinaryType):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            _WORD_BYTES,
        )
    if isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("bigint")
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
        return _WORD_BYTES + F.coalesce(n_bytes, zero)
    return _WORD_BYTES
