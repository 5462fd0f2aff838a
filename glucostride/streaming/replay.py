"""Process a backlog in spans of bounded size, in original arrival order.

A watermarked stream can't read recorded files a few at a time, because they are unordered. Nor can
it process a large backlog at once, because all its windows would be held in state together. A large
micro-batch is therefore partitioned into spans of arrival time, which are processed sequentially.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.joins import join_to, estimate_row_bytes
from glucostride.sources.folders import Folder
from glucostride.sources.parquet import rebalance_for_write
from glucostride.streaming.feed import Feed
from glucostride.streaming.runtime import BatchWriter, Run, await_all

# Below this row count, job startup overhead far exceeds a span's processing time.
_MIN_SPAN_ROWS = 100


def make_span_writer(
    write_batch: BatchWriter,
    run: Run,
    arrival_col: str,
    min_spans: int = 1,
    max_rows: float = math.inf,
) -> BatchWriter:
    """Wrap `write_batch` to process each micro-batch in spans, each with its own batch ID.

    A span covers whole minutes of `arrival_col` and is sized to roughly the batch byte limit or
    `max_rows`. A batch that fits in one span is passed through unchanged. A retried batch reuses
    the same spans and resumes at the first incomplete one.
    """

    def write_spans(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        progress_dir = Folder(spark, f"{run.checkpoint}/spans/{batch_id}")
        spans_dir = progress_dir / "sorted"
        unsplit_marker = progress_dir / "whole"
        if not (spans_dir.exists() or unsplit_marker.exists()):
            n_rows, n_bytes = batch_df.agg(
                F.count("*"), total(estimate_row_bytes(batch_df))
            ).first()
            required_spans = max(
                n_bytes / settings.max_batch_bytes(spark), n_rows / max_rows
            )
            n_spans = max(
                min_spans, math.ceil(min(required_spans, n_rows / _MIN_SPAN_ROWS))
            )
            if n_spans == 1 or n_rows == 0:
                unsplit_marker.create()
            else:
                with spans_dir.staged() as staging:
                    rebalanced = rebalance_for_write(
                        _with_span(batch_df, arrival_col, n_rows, n_spans), "span"
                    )
                    rebalanced.write.partitionBy("span").parquet(staging.path)
        if unsplit_marker.exists():
            write_batch(batch_df, batch_id)
        for span in spans_dir.names():
            if not (progress_dir / span).exists():
                span_df = spark.read.schema(batch_df.schema).parquet(
                    (spans_dir / span).path
                )
                write_batch(span_df, f"{batch_id}-{span.removeprefix('span=')}")
                (progress_dir / span).create()

    return write_spans


def replay(
    recorded_stream: DataFrame,
    arrival_col: str,
    feed: Feed,
    drain: bool,
    min_spans: int = 1,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append new rows from a recorded stream to a feed, then close the feed if `drain` is set."""
    run = Run.within(feed.path)
    write_spans = make_span_writer(
        lambda df, span_id: feed.append(decode(df), span_id),
        run,
        arrival_col,
        min_spans,
    )
    await_all(run.start(recorded_stream, write_spans))
    if drain:
        feed.close()


def _with_span(df: DataFrame, arrival_col: str, n_rows: int, n_spans: int) -> DataFrame:
    """Add a `span` ID that sorts chronologically. Only the per-minute counts need a global sort."""
    bucketed = df.withColumn(
        "_minute", epoch.floor_to(F.unix_seconds(arrival_col), epoch.MINUTE)
    )
    row_offset = F.sum("count").over(Window.orderBy("_minute")) - F.col("count")
    span = F.format_string("%06d", F.floor(row_offset * n_spans / n_rows)).alias("span")
    span_by_minute = bucketed.groupBy("_minute").count().select("_minute", span)
    return join_to(bucketed, span_by_minute, ["_minute"]).drop("_minute")
