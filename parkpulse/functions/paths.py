"""Facts read from a landed file's path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_source(path: Column) -> Column:
    """Text after 'source=' up to the first '/'."""
    return F.regexp_extract(path, r"source=([^/]*)", 1)


def file_park_id(path: Column) -> Column:
    """The number in a file name park_<id>.json, as BIGINT (NULL otherwise)."""
    return F.regexp_extract(path, r"(?:^|/)park_(-?\d+)\.json$", 1).try_cast("bigint")


def file_region(path: Column) -> Column:
    """The region of a catalog file name parks_list_<region>.json."""
    region = F.regexp_extract(path, r"(?:^|/)parks_list_(.*)\.json$", 1)
    return F.when(region != "", region)
