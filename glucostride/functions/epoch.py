"""Time arithmetic on epoch seconds. Windows are epoch-aligned and end-exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
SLOT = 300
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The year 2100. Device times at or beyond it are invalid, usually because they are in milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_800

# Files are announced up to this many seconds before the event time of their readings.
MAX_LEAD_SECONDS = 180

# ISO 8601 timestamp. Captures the local datetime, then the offset's sign, hours and minutes.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"
)


def is_plausible(seconds: Column) -> Column:
    """Return whether a device time is between 1970 and 2100. False for NaN."""
    return (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS)


def floor_to(seconds: Column, size: int) -> Column:
    """Return the start of the `size`-second window containing `seconds`, as an integer."""
    whole_seconds = F.floor(seconds)
    return whole_seconds - F.pmod(whole_seconds, F.lit(size))


def ceil_to(seconds: Column, size: int) -> Column:
    """Round `seconds` up to a multiple of `size`."""
    return -floor_to(-seconds, size)


def window_end(seconds: Column, size: int) -> Column:
    """Return the end of the `size`-second window containing `seconds`."""
    return floor_to(seconds, size) + size


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def second_of_day(seconds: Column) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.floor(seconds), F.lit(DAY))


def to_nearest_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to the nearest microsecond timestamp (Spark's own cast truncates)."""
    whole_seconds = F.floor(seconds)
    micros = F.rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast("bigint")
    return F.timestamp_micros(whole_seconds * MICROS_PER_SECOND + micros)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    local, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIME_PATTERN, n) for n in range(1, 5)
    )
    as_utc = F.concat(local, F.lit("Z")).try_cast("timestamp")
    offset = (
        F.concat(sign, hours).try_cast("bigint") * HOUR
        + F.concat(sign, minutes).try_cast("bigint") * MINUTE
    )
    offset = F.when(sign == "", 0).otherwise(offset)
    return F.timestamp_micros(F.unix_micros(as_utc) - offset * MICROS_PER_SECOND)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with no offset and fractional seconds only if needed."""
    epoch_start = F.lit("1970-01-01").cast("timestamp_ntz")
    in_utc = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch_start)
    return F.translate(in_utc.cast("string"), " ", "T")


def floor_timestamp(timestamp: Column, size: int) -> Column:
    """Floor a timestamp to a multiple of `size` epoch seconds."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), size))


def is_future_dated(seconds: Column, arrival: Column) -> Column:
    """Return whether a device time is more than `MAX_LEAD_SECONDS` after its arrival time."""
    return (
        seconds
        > (F.unix_micros(arrival) + MAX_LEAD_SECONDS * MICROS_PER_SECOND)
        / MICROS_PER_SECOND
    )


def is_late(arrival: Column, end: Column, lateness: int = 0) -> Column:
    """Return whether `arrival` is too late for the window ending at epoch second `end`."""
    return F.unix_seconds(arrival) >= end + lateness
