"""Run text model inference on window summaries, directly or through a reply cache."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glucostride import settings
from glucostride.functions import prompts
from glucostride.functions.measures import is_blank, round_mean, round_level
from glucostride.models.text import TextModel
from glucostride.operators.joins import join_to
from glucostride.operators.windows import SUMMARY_WINDOWS
from glucostride.workspace import materialize

CACHE_KEY = ["total_steps", "whole_glucose"]

# Stored means above this limit (mg/dL) are invalid, so their replies are excluded from the cache.
MAX_CACHED_LEVEL = 10_000

_REPLY_SCHEMA = "recommendation string, status string, n_attempts int"


def with_replies(
    summaries: DataFrame,
    model: TextModel,
    steps_length: int = SUMMARY_WINDOWS.steps_length,
    level: Column | None = None,
) -> DataFrame:
    """Add the model's `recommendation` for each row's `total_steps` and `avg_glucose`.

    `status` is 'ok', 'refused' or 'failed'. Refused and failed rows are kept with an empty
    recommendation. `n_attempts` is the number of calls needed to get a reply. `level` is the
    glucose value sent to the model and defaults to the rounded mean.

    Every evaluation of the result calls the model again, so materialize it before reuse.
    """
    steps = F.col("total_steps")
    level = round_mean(F.col("avg_glucose")) if level is None else level
    available_inputs = {
        "total_steps": steps,
        "avg_glucose": level,
        "prompt": prompts.build_prompt(
            prompts.format_prompt_data(steps, level, steps_length)
        ),
    }
    model_input = F.struct(
        *(available_inputs[name].alias(name) for name in model.inputs)
    )
    n_threads = 1
    if model.max_calls:
        # Cap concurrent model calls by fixing the number of tasks and threads per task.
        n_tasks = min(
            model.max_calls, settings.shuffle_partitions(summaries.sparkSession)
        )
        summaries = summaries.repartition(n_tasks)
        n_threads = model.max_calls // n_tasks
    schema = StructType(
        summaries.schema.fields + StructType.fromDDL(_REPLY_SCHEMA).fields
    )
    model_requests = summaries.withColumn("question", model_input)
    return model_requests.mapInArrow(
        partial(_generate_replies, model, n_threads), schema
    )


def raise_on_failure(replies: DataFrame) -> DataFrame:
    """Make the `status` column raise an error when it is evaluated for a failed model call."""
    status = F.col("status")
    error = F.raise_error("a model call failed; see the task's log")
    return replies.withColumn(
        "status", F.when(status == "failed", error).otherwise(status)
    )


def build_reply_cache(stored_replies: DataFrame) -> DataFrame:
    """Return the latest stored reply per cache key (step total and rounded glucose level)."""
    cacheable_replies = stored_replies.filter(
        F.col("total_steps").isNotNull()
        & F.col("avg_glucose").between(0, MAX_CACHED_LEVEL)
        & ~is_blank(F.col("recommendation"))
    )
    latest = F.min(F.struct(-F.unix_micros("written_at"), "recommendation"))
    return (
        cacheable_replies.withColumn("whole_glucose", round_level(F.col("avg_glucose")))
        .groupBy(*CACHE_KEY)
        .agg(latest["recommendation"].alias("recommendation"))
    )


def with_cached_replies(
    summaries: DataFrame, reply_cache: DataFrame, model: TextModel
) -> DataFrame:
    """Add replies from the `build_reply_cache` result, calling the model once per missing key.

    `source` is 'cache' or 'model'.
    """
    rounded_level = round_level(F.col("avg_glucose"))
    windows = materialize(
        summaries.withColumn("whole_glucose", rounded_level).drop("avg_glucose")
    )
    cache_misses = (
        windows.select(*CACHE_KEY).distinct().join(reply_cache, CACHE_KEY, "left_anti")
    )
    model_replies = with_replies(
        cache_misses, model, level=F.col("whole_glucose").cast("double")
    )
    all_replies = materialize(
        reply_cache.withColumn("source", F.lit("cache")).unionByName(
            model_replies.drop("status", "n_attempts").withColumn(
                "source", F.lit("model")
            )
        )
    )
    return join_to(windows, all_replies, CACHE_KEY)


def _generate_replies(
    model: TextModel, n_threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Call the model for each row, connecting lazily once per non-empty partition."""
    connect = cache(model.connect_counting)
    with ThreadPoolExecutor(n_threads) as pool:
        map_fn = pool.map if n_threads > 1 else map
        for batch in filter(len, batches):
            inputs = [values.to_pylist() for values in batch["question"].flatten()]
            results = map_fn(partial(_call_model_safely, connect()), *inputs)
            texts, statuses, attempts, errors = zip(*results)
            if failures := [error for error in errors if error]:
                log = logging.getLogger(__name__)
                log.warning(
                    "%d model calls failed, the first with %s",
                    len(failures),
                    failures[0],
                )
            batch = batch.append_column("recommendation", pa.array(texts, pa.string()))
            batch = batch.append_column("status", pa.array(statuses, pa.string()))
            batch = batch.append_column("n_attempts", pa.array(attempts, pa.int32()))
            yield batch.drop_columns(["question"])


def _call_model_safely(
    ask: Callable[..., tuple[str | None, int]], *inputs
) -> tuple[str, str, int | None, str | None]:
    try:
        text, n_attempts = ask(*inputs)
    except Exception as error:
        return "", "failed", None, repr(error)
    return text or "", "ok" if text else "refused", n_attempts, None
