"""Build the model prompt for one account and window."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.functions import epoch
from glucostride.functions.measures import round_mean

# Placeholders: glucose level, step window length in minutes, and step count.
DATA_FORMAT = "glucose level:%.1f mg/dL, steps counted for the last %s mins:%d steps"
UNKNOWN_LEVEL = "unknown"

REQUEST_FORMAT = (
    "A class of medical students is discussing these readings from a patient's wearable: %s. "
    "Explain what the two values may indicate, then give lifestyle recommendations in plain text."
)


def format_prompt_data(
    total_steps: Column, avg_glucose: Column, step_window_seconds: int
) -> Column:
    """Format the average glucose and the step total over `step_window_seconds` for the prompt."""
    minutes = F.lit(f"{step_window_seconds / epoch.MINUTE:g}")
    with_level = F.format_string(
        DATA_FORMAT, F.round(round_mean(avg_glucose), 1), minutes, total_steps
    )
    without_level = F.format_string(
        DATA_FORMAT.replace("%.1f", UNKNOWN_LEVEL), minutes, total_steps
    )
    return F.when(avg_glucose.isNull(), without_level).otherwise(with_level)


def build_prompt(prompt_data: Column) -> Column:
    """Insert the output of `format_prompt_data` into the prompt template."""
    prefix, suffix = REQUEST_FORMAT.split("%s")
    return F.concat(F.lit(prefix), prompt_data, F.lit(suffix))
