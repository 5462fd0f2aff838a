"""Parse record file names of the form `records_<shard>_<offset>_<epoch>.gz`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.functions import epoch

# Matches a record file name with any suffix. Up to 18 digits always fit in a bigint.
RECORD_NAME_PATTERN = r"^records_([0-9]{1,18})_([0-9]{1,18})_([0-9]{1,18})\.gz"


def strip_folder_prefix(object_name: Column, folder: str) -> Column:
    """Remove the leading `folder/` from an object name."""
    return F.substr(object_name, F.lit(len(folder) + 2))


def is_record_name(file_name: Column) -> Column:
    """Return whether the name starts with the record file pattern."""
    return file_name.rlike(RECORD_NAME_PATTERN)


def shard_digits(file_name: Column) -> Column:
    """Extract the shard number as a string, preserving leading zeros."""
    return F.regexp_extract(file_name, RECORD_NAME_PATTERN, 1)


def offset_digits(file_name: Column) -> Column:
    """Extract the device's offset within its shard as a string, preserving leading zeros."""
    return F.regexp_extract(file_name, RECORD_NAME_PATTERN, 2)


def file_epoch(file_name: Column) -> Column:
    """Extract the file's timestamp in epoch seconds, or null if it is not a record file."""
    return F.regexp_extract(file_name, RECORD_NAME_PATTERN, 3).try_cast("bigint")


def account_id(file_name: Column) -> Column:
    """Concatenate the shard and offset digits. IDs of different devices may collide."""
    return F.concat(shard_digits(file_name), offset_digits(file_name))


def is_fresh(file_time: Column, now: Column) -> Column:
    """Return whether a file is dated zero to three minutes after the current minute's start."""
    minute_start = epoch.floor_to(now, epoch.MINUTE)
    return file_time.between(minute_start, minute_start + epoch.MAX_LEAD_SECONDS)
