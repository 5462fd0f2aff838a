"""Rebuild the summary table from the files in a bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.operators.bundles import BundledWindow, Bundles
from glucostride.operators.manifest import record_files
from glucostride.operators.unpacking import read_files
from glucostride.operators.windows import (
    SUMMARY_WINDOWS,
    Windows,
    sum_measures,
    with_summary,
)
from glucostride.sources.object_stores import ObjectStore
from glucostride.sources.table import Table
from glucostride.workspace import materialize


def rebuild_summaries(
    store: ObjectStore,
    bucket: str,
    folder: str,
    output: Table,
    quarantine: Table,
    windows: Windows = SUMMARY_WINDOWS,
) -> None:
    """Overwrite `output` with summaries of all record files, whether or not they were announced.

    No readings are treated as late. `n_files` counts the files that contributed to a window.
    """
    files = store.with_content(record_files(store.listing(bucket, folder), folder))
    lines = materialize(read_files(files.select("object_name", "gz_bytes")))
    is_rejected = F.col("reason").isNotNull()
    quarantine.replace(
        lines.filter(is_rejected).select("object_name", "line_no", "reason", "raw_text")
    )

    def build_aggregations(window: BundledWindow) -> list[Column]:
        n_files = F.count_distinct(
            F.when(window.in_last(windows.span), F.col("object_name"))
        )
        return [*sum_measures(windows, window), n_files.alias("n_files")]

    # Use one window per bundle: Spark would replicate the readings for each extra distinct count.
    bundles = Bundles(windows.period, windows.span, size=1)
    aggregated_df = bundles.aggregate(
        bundles.assign(lines.filter(~is_rejected)), build_aggregations
    )
    output.replace(
        with_summary(aggregated_df).select(
            "account",
            "window_end",
            "total_steps",
            "avg_glucose",
            "n_files",
            epoch.utc_day(F.col("end")).alias("day"),
        )
    )
