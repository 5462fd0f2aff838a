"""Analytics on the text model's call volume, its replies, and step activity after each reply."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import (
    advice_band,
    is_blank,
    reported_band,
    total,
    round_level,
)
from glucostride.operators.groups import running_sums
from glucostride.operators.joins import union_all
from glucostride.operators.parsing import (
    valid_recommendation_messages,
    valid_step_messages,
)

# A step message covers the preceding 10 minutes, so messages published in this range of seconds
# after a recommendation cover the 30 minutes that follow the recommendation.
FOLLOW_UP_START_SECONDS = 600
FOLLOW_UP_END_SECONDS = 2_400


def estimate_call_volume(summaries: DataFrame) -> DataFrame:
    """Estimate hourly total calls, peak calls and distinct inputs, at one call per summary."""
    calls = summaries.select(
        epoch.floor_timestamp(F.col("window_end"), epoch.HOUR).alias("hour_start"),
        "account",
        "window_end",
        "total_steps",
        round_level(F.col("avg_glucose")).alias("level"),
    )
    groupings = (["account"], ["window_end"], ["total_steps", "level"])
    counts = calls.groupingSets(
        [["hour_start", *cols] for cols in groupings], *calls.columns
    ).count()
    calls_per_window = F.when(F.col("window_end").isNotNull(), F.col("count"))
    return counts.groupBy("hour_start").agg(
        F.sum(calls_per_window).alias("n_calls"),
        F.count("account").alias("n_accounts"),
        F.max(calls_per_window).alias("peak_calls"),
        F.count("total_steps").alias("n_inputs"),
    )


def audit_replies(messages: DataFrame) -> DataFrame:
    """Report the empty reply rate and the length of non-empty replies per hour and glucose band."""
    reply = F.col("recommendation")
    replies = valid_recommendation_messages(messages).select(
        "message_id",
        "account",
        epoch.floor_timestamp(F.col("publish_time"), epoch.HOUR).alias("hour_start"),
        reported_band(F.col("avg_glucose")).alias("band"),
        F.when(~is_blank(reply), F.length(reply).cast("bigint")).alias("length"),
    )
    n_empty = F.count_if(F.col("length").isNull())
    return (
        replies.distinct()
        .groupBy("hour_start", "band")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("account").alias("n_accounts"),
            n_empty.alias("n_empty"),
            (n_empty / F.count("*")).alias("empty_share"),
            F.avg("length").alias("avg_length"),
            F.max("length").alias("max_length"),
        )
    )


def compare_follow_up_steps(
    recommendation_messages: DataFrame, step_messages: DataFrame
) -> DataFrame:
    """Compare steps before and after recommendations, by band and by whether advice was given.

    A sweep line avoids a range join. A step message counts toward all recommendations in a time
    interval, so it is added to a running sum at the interval's start and subtracted at its end.
    Each recommendation reads the running sum at its own timestamp.
    """
    time = F.unix_micros("publish_time")
    recommendations = valid_recommendation_messages(recommendation_messages).select(
        "message_id",
        "account",
        time.alias("time"),
        "total_steps",
        reported_band(F.col("avg_glucose")).alias("band"),
        (F.col("recommendation") != "").alias("advised"),
    )
    deltas = [
        F.struct(
            (time - seconds * epoch.MICROS_PER_SECOND).alias("time"),
            F.lit(sign).alias("messages"),
            (F.col("total_steps").cast("decimal(20, 0)") * sign).alias("steps"),
        )
        for seconds, sign in ((FOLLOW_UP_END_SECONDS, 1), (FOLLOW_UP_START_SECONDS, -1))
    ]
    steps = valid_step_messages(step_messages).distinct()
    events = (
        union_all(
            [
                recommendations.distinct(),
                steps.select("account", F.inline(F.array(deltas))),
            ]
        )
        .groupBy("account", "time", "band", "advised")
        .agg(
            F.count("*").alias("n"),
            F.avg("total_steps").alias("steps_before"),
            F.sum("messages").alias("messages"),
            F.sum("steps").alias("steps"),
        )
    )
    n_with_follow_up = F.when(F.col("messages_so_far") > 0, F.col("n"))

    def mean_with_follow_up(name: str) -> Column:
        return F.sum(F.col(name).cast("double") * n_with_follow_up) / F.sum(
            n_with_follow_up
        )

    return (
        running_sums(events, ["account"], "time", ["messages", "steps"])
        .filter(F.col("band").isNotNull())
        .groupBy("band", "advised")
        .agg(
            F.sum("n").alias("n_recommendations"),
            total(n_with_follow_up).alias("n_followed"),
            mean_with_follow_up("steps_before").alias("avg_steps_before"),
            mean_with_follow_up("steps_so_far").alias("avg_steps_after"),
        )
    )


def stratified_sample(
    messages: DataFrame, per_band: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to `per_band` non-empty replies per glucose band.

    Messages with the lowest id hashes are selected, so input order and duplicates have no effect.
    Only ids are shuffled, and each task emits only its local top N. The sampled ids (at most
    `3 * per_band`) are then broadcast and joined back to fetch the reply text.
    """
    candidates = (
        valid_recommendation_messages(messages)
        .filter(F.col("recommendation") != "")
        .select("message_id", advice_band(F.col("avg_glucose")).alias("band"))
        .distinct()
    )
    id_hash = F.xxhash64(F.lit(seed), "message_id")
    rank = F.row_number().over(
        Window.partitionBy("band").orderBy(id_hash, "message_id")
    )
    band_sizes = candidates.groupBy("band").agg(F.count("*").alias("band_size"))
    sampled_ids = candidates.withColumn("draw", rank).filter(F.col("draw") <= per_band)
    sampled = messages.join(
        F.broadcast(sampled_ids.join(band_sizes, "band")), "message_id"
    )
    return (
        valid_recommendation_messages(sampled)
        .select(
            "message_id",
            "band",
            "band_size",
            "account",
            "avg_glucose",
            "recommendation",
        )
        .distinct()
    )
