"""Spark session setup for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing each expression's call site takes longer than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets streams share compiled code and Python workers, instead of each warming up its own.
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    # A step total that overflows 64 bits must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Only affects how timestamps are displayed: all time arithmetic is done in epoch seconds.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. `settings` override all defaults; spark-submit overrides SQL defaults."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**STARTUP_DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` for config keys not set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of a `with` block, then restore the session config."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
