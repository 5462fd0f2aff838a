"""Run the live feed's services, or any ready-made job on a data folder.

A TOPIC is `kafka://host:port/name` or a folder. A STORE is a Parquet table of objects if it ends in
`.parquet`, and otherwise the root path containing the buckets, like `/mnt/buckets` or `s3a://`.
An INSTANT is an ISO 8601 timestamp, in UTC unless it has an offset.
"""

import inspect
import signal
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from threading import Event
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from glucostride.functions import epoch
from glucostride.jobs.announcer import Announcer
from glucostride.jobs.rebuild import rebuild_summaries
from glucostride.jobs.recommendation_table import RecommendationTable
from glucostride.jobs.retention import expire_readings
from glucostride.models.hosted import HostedModel, open_model
from glucostride.models.text import TextModel
from glucostride.plans import catalog
from glucostride.plans.inputs import FOLDER, N_SHARDS
from glucostride.session import build_session
from glucostride.sources.object_stores import open_store
from glucostride.sources.table import Table
from glucostride.sources.topics import open_topic
from glucostride.streaming.feed import DEFAULT_OUT_OF_ORDER_SECONDS
from glucostride.streaming.ingestion import Landing, start_folder_ingestion
from glucostride.streaming.monitor import Monitor
from glucostride.streaming.runtime import Run, await_all

_INTERVAL_HELP = (
    "keep running and look for input this often; by default, catch up and stop"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process's arguments."""
    options = build_parser().parse_args(argv)
    options.command(build_session("glucostride"), options)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed options expose the handler as `command(spark, options)`."""
    parser = ArgumentParser(prog="glucostride", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, add_options in (
        (announce, _add_announce_options),
        (monitor, _add_monitor_options),
        (watch, _add_watch_options),
        (rebuild, _add_rebuild_options),
        (expire, _add_expire_options),
    ):
        add_options(_add_command(subparsers, command, command))
    run_parser = subparsers.add_parser(
        "run", help="Run a ready-made job on a data folder."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in catalog.jobs().values():
        _add_job_options(_add_command(job_subparsers, job, partial(run_job, job)), job)
    return parser


def announce(spark: SparkSession, options: Namespace) -> None:
    """Publish a "file is ready" message for each fresh record file."""
    store = open_store(spark, options.store, options.inventory)
    topic = open_topic(spark, options.topic)
    announcer = Announcer(store, topic, options.bucket, options.folder, options.shards)
    now = options.now or datetime.now(UTC)
    if options.record_dir is None:
        announcer.announce_fresh(now)
    else:
        since = options.since or now.replace(second=0, microsecond=0)
        announcer.announce_due(options.record_dir, since, options.until or now, now)


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Turn announced files into step counts and recommendations."""
    step_topic, recommendation_topic = (
        address and open_topic(spark, address)
        for address in (options.step_topic, options.recommendation_topic)
    )
    model = options.model
    if options.max_model_calls and isinstance(model, HostedModel):
        model = replace(model, max_calls=options.max_model_calls)
    application = Monitor(
        spark,
        open_topic(spark, options.subscription),
        open_store(spark, options.store),
        options.work_dir,
        step_topic=step_topic,
        recommendation_topic=recommendation_topic,
        table=options.output_table and RecommendationTable(spark, options.output_table),
        model=model,
        stop_on_model_failure=not options.publish_failures,
        lateness=options.lateness,
        disorder=options.disorder,
        each_file_once=options.each_file_once,
        double_encode_steps=not options.plain_steps,
    )
    if options.interval is None:
        application.catch_up(options.drain)
    else:
        stop_event = Event()
        signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
        application.serve(options.interval, stop_event)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest readings from gzip files as they arrive in a folder, without announcements."""
    store = open_store(spark, options.store, options.inventory)
    landing_zone = Landing(spark, options.work_dir)
    run = Run.within(options.work_dir, options.interval)
    await_all(
        start_folder_ingestion(store, options.bucket, options.folder, landing_zone, run)
    )


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the summary table from all record files of a folder."""
    store = open_store(spark, options.store, options.inventory)
    quarantine = Table(spark, options.quarantine_table)
    output = Table(spark, options.output_table, by_day=True)
    rebuild_summaries(store, options.bucket, options.folder, output, quarantine)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Roll up expired readings into 5-minute aggregates and delete them from the archive."""
    archive = Table(spark, options.archive, by_day=True)
    aggregates = Table(spark, options.aggregate_table, by_day=True)
    expire_readings(
        archive, aggregates, options.now or datetime.now(UTC), options.keep_seconds
    )


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: Namespace
) -> None:
    """Run a job with the options that match its parameters, then write or show the result."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    result = job(spark, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def instant(text: str) -> datetime:
    """Parse an ISO 8601 string, defaulting to UTC regardless of the system time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_command(
    subparsers, documented_func: Callable, handler: Callable
) -> ArgumentParser:
    doc = inspect.getdoc(documented_func)
    parser = subparsers.add_parser(
        documented_func.__name__, help=doc.splitlines()[0], description=doc
    )
    parser.set_defaults(command=handler)
    return parser


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True)
    parser.add_argument(
        "--inventory", help="a table of the store's files, instead of listing them"
    )
    parser.add_argument("--bucket", required=True)
    parser.add_argument("--folder", default=FOLDER)


def _add_announce_options(parser: ArgumentParser) -> None:
    _add_folder_options(parser)
    parser.add_argument("--topic", required=True)
    parser.add_argument(
        "--shards", type=int, default=N_SHARDS, help="how many shards there are"
    )
    parser.add_argument(
        "--now", type=instant, metavar="INSTANT", help="instead of the clock"
    )
    dedup_group = parser.add_argument_group("announcing each file only once")
    dedup_group.add_argument(
        "--record-dir", help="where to remember the announced files"
    )
    dedup_group.add_argument(
        "--since", type=instant, metavar="INSTANT", help="the first minute mark"
    )
    dedup_group.add_argument(
        "--until", type=instant, metavar="INSTANT", help="the last minute mark"
    )


def _add_monitor_options(parser: ArgumentParser) -> None:
    parser.add_argument("--subscription", required=True, metavar="TOPIC")
    parser.add_argument("--store", required=True)
    parser.add_argument(
        "--work-dir", required=True, help="holds all that is needed to resume"
    )
    parser.add_argument("--step-topic", metavar="TOPIC")
    parser.add_argument("--recommendation-topic", metavar="TOPIC")
    parser.add_argument("--output-table", help="the folder of the recommendation table")
    parser.add_argument(
        "--model",
        type=open_model,
        default="rules",
        help="'rules', 'dry-run' or a model's URL",
    )
    parser.add_argument(
        "--max-model-calls", type=int, help="under way at once in the whole job"
    )
    parser.add_argument(
        "--publish-failures",
        action="store_true",
        help="as empty replies, instead of stopping",
    )
    parser.add_argument(
        "--lateness", type=int, default=0, help="seconds that a window waits"
    )
    parser.add_argument(
        "--disorder",
        type=int,
        default=DEFAULT_OUT_OF_ORDER_SECONDS,
        help="seconds by which the subscription may deliver messages out of order",
    )
    parser.add_argument(
        "--each-file-once", action="store_true", help="skip repeated announcements"
    )
    parser.add_argument(
        "--plain-steps", action="store_true", help="JSON-encode steps only once"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--interval", type=float, metavar="SECONDS", help=_INTERVAL_HELP
    )
    mode_group.add_argument(
        "--drain", action="store_true", help="end the feed: close every window"
    )


def _add_watch_options(parser: ArgumentParser) -> None:
    _add_folder_options(parser)
    parser.add_argument(
        "--work-dir", required=True, help="for readings, quarantine and checkpoint"
    )
    parser.add_argument(
        "--interval", type=float, metavar="SECONDS", help=_INTERVAL_HELP
    )


def _add_rebuild_options(parser: ArgumentParser) -> None:
    _add_folder_options(parser)
    parser.add_argument("--output-table", required=True)
    parser.add_argument("--quarantine-table", required=True)


def _add_expire_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, help="a table of readings, laid out by day"
    )
    parser.add_argument("--aggregate-table", required=True)
    parser.add_argument(
        "--now", type=instant, metavar="INSTANT", help="instead of the clock"
    )
    parser.add_argument("--keep-seconds", type=int, default=epoch.DAY)


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Expose each optional job parameter as a CLI flag."""
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder for the result; else it is shown"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        converter = {datetime: instant, TextModel: open_model}.get(
            param_type, param_type
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=SUPPRESS,
            help=f"default: {parameter.default}",
            **(
                {"action": BooleanOptionalAction}
                if param_type is bool
                else {"type": converter}
            ),
        )
