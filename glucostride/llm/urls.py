"""Column expressions for parsing URLs. Every part is empty if the URL is null or lacks '://'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.llm.frames import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def host_of(url: Column) -> Column:
    """Extract the host, from after the first '://' up to '/', '?' or '#', with A-Z lowercased."""
    return ascii_lower(_extract_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the path, from after the host up to '?' or '#'."""
    return _extract_part(url, 2)


def query_of(url: Column) -> Column:
    """Extract the query string, from after the '?' that ends the path up to '#'."""
    return _extract_part(url, 3)


def _extract_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
