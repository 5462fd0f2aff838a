"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row checksum digest count found score fingerprint keeper ids start end length words word "
    "host path bucket size spans kind value matches shard suffix rule s _salt".split()
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and very long texts, null and reused IDs, and a duplicate."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Ünï\u00a0cödé 😀 İx ΟΔΟΣ e\u0301 \x00 end."),
        (904, random_text(904, 30_000)),
        (905, "x" * 20_000),
        (None, random_text(906, 50)),
        (None, random_text(907, 50)),
        (None, None),
        (908, random_text(908, 50)),
        (908, random_text(909, 50)),
        (910, random_text(910, 50)),
        (910, random_text(910, 50)),
    ]


def find_hash_collision(spark: SparkSession) -> tuple[str, str]:
    """Return two one-word texts whose 32-bit hashes collide, as happens in any large corpus."""
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    pairs_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    return tuple(pairs_df.filter("a != b").select("a", "b").first())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def table(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Build a three-partition DataFrame with the given Arrow types, plus conflicting columns."""
    schema = pa.schema(list(column_types.items()))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table).repartition(3))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def normalize_rows(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to sorted tuples for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
