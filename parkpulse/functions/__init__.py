"""Column expressions shared by the operators (all built-in, JVM-side)."""

from parkpulse.functions.json import (
    as_bool,
    as_double,
    as_instant,
    as_long,
    json_array,
    json_kind,
    json_scalar,
    parse_line,
    scalar_offence,
)
from parkpulse.functions.paths import file_region, file_park_id, file_source
from parkpulse.functions.time import minute_keys, partition_minute
from parkpulse.functions.waits import wait_category

__all__ = [
    "as_bool",
    "as_double",
    "as_instant",
    "as_long",
    "file_park_id",
    "file_region",
    "file_source",
    "json_array",
    "json_kind",
    "json_scalar",
    "minute_keys",
    "parse_line",
    "partition_minute",
    "scalar_offence",
    "wait_category",
]
