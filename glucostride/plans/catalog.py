"""Registry of built-in jobs, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from glucostride.plans import (
    account_reports,
    announcing,
    decoding,
    feed_audits,
    ingesting,
    learning,
    monitoring,
    population_reports,
    reading_streams,
    recommending,
    reply_audits,
    topic_streams,
    upkeep,
    windowing,
)

# Listed in pipeline order.
JOB_MODULES = (
    announcing,
    decoding,
    ingesting,
    windowing,
    monitoring,
    recommending,
    reading_streams,
    topic_streams,
    upkeep,
    feed_audits,
    reply_audits,
    account_reports,
    population_reports,
    learning,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
