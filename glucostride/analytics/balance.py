"""Reconciliation of the step feed's published and late outputs against the source bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import total
from glucostride.operators.joins import join_to, union_all
from glucostride.operators.manifest import record_files
from glucostride.operators.parsing import valid_announcements
from glucostride.operators.windows import STEP_WINDOWS
from glucostride.sources.object_stores import OBJECT_KEY, ObjectStore
from glucostride.workspace import materialize

_WINDOW_KEY = ["account", "window_end"]
_METRIC_COLUMNS = [
    "steps_stored",
    "steps_unannounced",
    "steps_missed",
    "steps_published",
    "steps_repeated",
    "n_late",
]


class ReconciliationError(RuntimeError):
    """Raised when step totals or late reading counts do not match the source data."""


def reconcile_steps(
    store: ObjectStore,
    bucket: str,
    folder: str,
    announcements: DataFrame,
    published: DataFrame,
    late: DataFrame,
) -> DataFrame:
    """Reconcile steps per window across a folder's record files and all announced objects.

    `steps_published` and `n_late` come from the feed's outputs. The other metrics are derived only
    from the objects and announcements, so they provide an independent cross-check.
    """
    window_end = F.timestamp_seconds(
        epoch.window_end(F.col("epoch_time"), STEP_WINDOWS.period)
    )
    # A delivery is on time for exactly those windows that end after the start of its period.
    period = epoch.floor_timestamp(F.col("publish_time"), STEP_WINDOWS.period).alias(
        "period"
    )
    valid = valid_announcements(announcements)
    deliveries = materialize(valid.groupBy(*OBJECT_KEY, period).count())
    objects = union_all(
        [record_files(store.listing(bucket, folder), folder), deliveries]
    )
    lines = store.read_lines(materialize(objects.select(*OBJECT_KEY).distinct()))
    stored_totals = (
        lines.filter(F.col("reason").isNull())
        .groupBy(*OBJECT_KEY, "account", window_end.alias("window_end"))
        .agg(total("steps_count").alias("steps"), F.count("*").alias("n_lines"))
    )
    metric_sources = [
        _expected(stored_totals, deliveries),
        published.select(*_WINDOW_KEY, F.col("total_steps").alias("steps_published")),
        late.select(
            "account", window_end.alias("window_end"), F.lit(1).alias("n_late")
        ),
    ]
    sums = (total(name).alias(name) for name in [*_METRIC_COLUMNS, "n_late_expected"])
    reconciliation = materialize(
        union_all(metric_sources).groupBy(*_WINDOW_KEY).agg(*sums)
    )
    mismatch = reconciliation.filter(
        "steps_stored + steps_repeated != steps_unannounced + steps_missed + steps_published "
        "OR n_late != n_late_expected"
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"the step feed doesn't balance, for one in {mismatch}"
        )
    return reconciliation.drop("n_late_expected")


def _expected(stored_totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the expected reconciliation metrics for each object and window."""
    by_object = deliveries.groupBy(*OBJECT_KEY).agg(
        F.sum("count").alias("n_all"),
        F.collect_list(F.struct("period", "count")).alias("periods"),
    )
    on_time_periods = F.filter(
        "periods", lambda delivery: delivery["period"] < F.col("window_end")
    )
    n_on_time = F.zeroifnull(
        F.aggregate(
            on_time_periods["count"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
    )
    steps = F.col("steps")
    n_deliveries = F.zeroifnull("n_all")
    return join_to(stored_totals, by_object, OBJECT_KEY).select(
        *_WINDOW_KEY,
        steps.alias("steps_stored"),
        F.when(n_deliveries == 0, steps).alias("steps_unannounced"),
        F.when((n_deliveries > 0) & (n_on_time == 0), steps).alias("steps_missed"),
        F.when(n_on_time > 1, steps * (n_on_time - 1)).alias("steps_repeated"),
        (F.col("n_lines") * (n_deliveries - n_on_time)).alias("n_late_expected"),
    )
