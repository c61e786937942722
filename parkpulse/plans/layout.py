"""Storing a table so that filters on either of two columns read few files.

Sorting by one column helps filters on that column alone.  Here rows are ordered
along a Hilbert curve through the combinations of both columns' values.  The
curve never jumps, so that each stretch of it, and so each file, holds a small
range of either column.  Parquet keeps these ranges, and readers skip files by
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 5
"""Times that each column's range is halved."""


def curve_places(levels: int = LEVELS) -> list[list[int]]:
    """The place on the curve of each cell of a square with 2**levels cells a side.

    A square is made of four smaller ones, the first and the last of them turned
    so that each one ends beside the start of the next.
    """
    if not levels:
        return [[0]]
    part = curve_places(levels - 1)
    quarter, side = len(part) ** 2, range(len(part))
    turned = [[part[y][x] for y in side] for x in side]
    turned_back = [[part[-1 - y][-1 - x] for y in side] for x in side]
    low = [turned[x] + [quarter + p for p in part[x]] for x in side]
    high = [[3 * quarter + p for p in turned_back[x]] + [2 * quarter + p for p in part[x]] for x in side]
    return low + high


def write_layout(df: DataFrame, path: str, columns: tuple[str, str], files: int) -> None:
    """Write ``df`` to the new folder ``path``, in at most ``files`` files that each hold
    a small range of both ``columns`` (numbers or timestamps; rows without a value
    go with the least ones).

    Columns are cut where their values stand in the rows, not by equal steps, so
    that a park with many rows is spread over as many files as it needs.
    """
    as_number = {name: F.col(name).cast("double") for name in columns}
    shares = [n / 2**LEVELS for n in range(1, 2**LEVELS)]
    cuts = df.agg(*[F.percentile_approx(value, shares, 10_000).alias(name) for name, value in as_number.items()]).first()

    def bucket(name: str) -> Column:
        bounds = F.array(*[F.lit(float(c)) for c in cuts[name] or []]).cast("array<double>")
        return F.size(F.filter(bounds, lambda cut: cut < as_number[name]))

    places = F.array(*[F.lit(place) for row in curve_places() for place in row])
    placed = df.withColumn("_place", F.get(places, bucket(columns[0]) * 2**LEVELS + bucket(columns[1])))
    placed.repartitionByRange(files, "_place", *columns).sortWithinPartitions(*columns).drop("_place").write.parquet(path)


def file_ranges(table: DataFrame, columns: list[str]) -> list[dict]:
    """For each file of a table, the least and greatest value of each column."""
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    return [r.asDict() for r in table.groupBy(F.input_file_name().alias("file")).agg(*ends).collect()]


def files_holding(ranges: list[dict], column: str, low: Column, high: Column) -> Column:
    """How many files a reader can't skip when it looks for ``low <= column < high``."""
    known = [r for r in ranges if r[f"min_{column}"] is not None]
    return sum((((F.lit(r[f"min_{column}"]) < high) & (F.lit(r[f"max_{column}"]) >= low)).cast("bigint") for r in known), F.lit(0).cast("bigint"))


def ride_lookups(table: DataFrame) -> DataFrame:
    """What it takes to read one park's whole history, or one hour of all parks.

    Output: park_id or hour_start, matching_rows, files (of the table) and
    files_read.
    """
    ranges = file_ranges(table, ["park_id", "timestamp"])
    hour, park = F.col("hour_start"), F.col("park_id")
    parks = table.where(park.isNotNull()).groupBy("park_id").agg(F.count("*").alias("matching_rows")).withColumn(
        "hour_start", F.lit(None).cast("timestamp")).withColumn("files_read", files_holding(ranges, "park_id", park, park + 1))
    hours = table.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(F.count("*").alias("matching_rows")).withColumn(
        "park_id", F.lit(None).cast("bigint")).withColumn(
        "files_read", files_holding(ranges, "timestamp", hour, hour + F.expr("INTERVAL 1 HOUR")))
    return parks.unionByName(hours).select(
        "park_id", "hour_start", "matching_rows", F.lit(len(ranges)).cast("bigint").alias("files"), "files_read")
