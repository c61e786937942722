"""Incremental maintenance: watermark, pruned scan with lookback, file-wise merge.

Rides have no unique key, so a merge replaces whole landed files: every row
remembers the ``file_path`` it came from, and a re-landed or newly landed file
replaces all of that file's rows.  Only the dates of the scanned files are
rewritten; every other date keeps its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.functions.time import partition_minute
from parkpulse.operators.flatten import catalog_parks, ride_rows
from parkpulse.plans import refresh, tables
from parkpulse.schemas import RIDE_WAITS_COLUMNS
from parkpulse.sources.landed import classify_catalog_lines, current_lines, usable, with_versions

DEFAULT_LOOKBACK = dt.timedelta(minutes=5)


def cutoff_at(lines: DataFrame, fraction: float = 0.8):
    """least landed_at + fraction * (greatest - least), to the microsecond."""
    row = lines.agg(
        F.min(F.unix_micros("landed_at")).alias("lo"), F.max(F.unix_micros("landed_at")).alias("hi")
    ).first()
    if row["lo"] is None:
        return None
    micros = row["lo"] + int((row["hi"] - row["lo"]) * fraction)
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=micros)


def _latest_date_max(spark: SparkSession, root: str, schema, column: str):
    """Greatest ``column`` of a table, reading only its newest date partition."""
    dates = tables.dates(spark, root)
    if not dates:
        return None
    newest = tables.read(spark, root, schema, with_date=True).where(F.col("date") == F.lit(dates[-1]).cast("date"))
    return newest.agg(F.max(column)).first()[0]


def wait_watermark(spark: SparkSession, warehouse: str):
    """Latest snapshot time in the ride-waits table (None without a table)."""
    return _latest_date_max(spark, refresh.waits_root(warehouse), refresh.STORED_RIDE_WAITS, "timestamp")


def catalog_watermark(spark: SparkSession, warehouse: str):
    return _latest_date_max(spark, refresh.catalog_root(warehouse), refresh.STORED_PARK_CATALOG, "loaded_at")


def pruned_lines(lines: DataFrame, watermark, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Landed lines of files filed at or after ``watermark - lookback``.

    The test runs on the partition columns alone, so on a folder-partitioned
    landing it prunes whole folders.
    """
    if watermark is None:
        return lines
    start = F.lit(watermark - lookback).cast("timestamp")
    return lines.where(partition_minute() >= start)


def incremental_scan(lines: DataFrame, watermark, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Current versions with a valid minute at or after ``watermark - lookback``."""
    return current_lines(pruned_lines(lines, watermark, lookback), spread=False)


def _touched_dates(scanned: DataFrame) -> list[str]:
    """UTC dates of the scanned files (one small distinct set)."""
    rows = scanned.select(F.to_date("snapshot_ts").alias("d")).distinct().collect()
    return sorted(str(r["d"]) for r in rows)


def merge_waits(spark: SparkSession, warehouse: str, scanned: DataFrame) -> int:
    """Replace, in the ride-waits table, every scanned file's rows by its new rows.

    ``scanned`` holds current lines (see :func:`incremental_scan`), which are parsed
    here, once.  Only the dates of scanned files are rewritten, and rows that stay
    are not moved.  Returns rows written.
    """
    root = refresh.waits_root(warehouse)
    dates = _touched_dates(scanned)
    if not dates:
        return 0
    files = scanned.select("file_path").distinct()
    new_rows = ride_rows(refresh.placed_wait_lines(scanned)).select(*refresh.STORED_RIDE_WAITS.fieldNames())
    old = tables.read(spark, root, refresh.STORED_RIDE_WAITS, with_date=True)
    kept = (
        old.where(F.col("date").isin([dt.date.fromisoformat(d) for d in dates]))
        .drop("date")
        .join(files, "file_path", "left_anti")
    )
    return tables.overwrite_dates(
        kept.unionByName(new_rows), root, F.to_date("timestamp"), dates, refresh.RIDE_WAITS_CLUSTER, placed=True
    )


def refresh_waits_incremental(
    lines: DataFrame, warehouse: str, lookback: dt.timedelta = DEFAULT_LOOKBACK
) -> int:
    """Watermark, pruned scan and merge.  Without a table, everything loads."""
    spark = lines.sparkSession
    if not tables.exists(spark, refresh.waits_root(warehouse)):
        return refresh.refresh_ride_waits(lines, warehouse, keep_rejects=False)
    watermark = wait_watermark(spark, warehouse)
    return merge_waits(spark, warehouse, incremental_scan(lines, watermark, lookback))


def merge_catalog(spark: SparkSession, warehouse: str, scanned: DataFrame, processed_at=None) -> int:
    """Replace every scanned catalog file's rows; rows stay ordered within each date."""
    root = refresh.catalog_root(warehouse)
    dates = _touched_dates(scanned)
    if not dates:
        return 0
    files = scanned.select("file_path").distinct()
    new_rows = catalog_parks(usable(scanned), processed_at).select(*refresh.STORED_PARK_CATALOG.fieldNames())
    old = tables.read(spark, root, refresh.STORED_PARK_CATALOG, with_date=True)
    kept = (
        old.where(F.col("date").isin([dt.date.fromisoformat(d) for d in dates]))
        .drop("date")
        .join(files, "file_path", "left_anti")
    )
    merged = kept.unionByName(new_rows).withColumn("date", F.to_date("loaded_at"))
    return tables.overwrite_dates(merged, root, F.col("date"), dates, refresh.PARK_CATALOG_CLUSTER)


def refresh_catalog_incremental(
    lines: DataFrame, warehouse: str, lookback: dt.timedelta = DEFAULT_LOOKBACK, processed_at=None
) -> int:
    spark = lines.sparkSession
    if not tables.exists(spark, refresh.catalog_root(warehouse)):
        return refresh.refresh_park_catalog(lines, warehouse, processed_at=processed_at, keep_rejects=False)
    watermark = catalog_watermark(spark, warehouse)
    scanned = classify_catalog_lines(pruned_lines(lines, watermark, lookback))
    scanned = scanned.where(F.col("visible") & F.col("snapshot_ts").isNotNull())
    return merge_catalog(spark, warehouse, scanned, processed_at)


def backfill_waits(lines: DataFrame, warehouse: str, first: dt.date, last: dt.date) -> int:
    """Recompute the ride-waits rows of dates first..last (inclusive) from the
    current lines; dates in range without rows end up empty, others are untouched."""
    spark = lines.sparkSession
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    lo = F.lit(dt.datetime.combine(first, dt.time(), dt.UTC)).cast("timestamp")
    hi = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.UTC)).cast("timestamp")
    in_range = lines.where((partition_minute() >= lo) & (partition_minute() < hi))
    current = refresh.placed_wait_lines(with_versions(in_range, spread=False).where("visible"))
    rows = ride_rows(current).select(*refresh.STORED_RIDE_WAITS.fieldNames())
    return tables.overwrite_dates(
        rows, refresh.waits_root(warehouse), F.to_date("timestamp"), days, refresh.RIDE_WAITS_CLUSTER, placed=True)


def reconcile(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Per UTC date: rows of each table and the multiset differences of whole
    ten-column tuples (NULL equal to NULL).  A signed count per tuple replaces
    a null-safe join.

    Rows of one ride at one snapshot are told apart by two 64-bit hashes of their other
    columns, and of which of these are NULL (a hash passes over NULLs).  So no
    names are shuffled.
    """
    keys = ["timestamp", "park_id", "ride_id"]
    rest = [name for name in RIDE_WAITS_COLUMNS if name not in keys]
    content = [*rest, *[F.col(name).isNull() for name in rest]]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"h{seed}") for seed in (1, 2)]
    signed = full.select(*keys, *hashes, F.lit(1).alias("f"), F.lit(0).alias("i")).unionByName(
        incremental.select(*keys, *hashes, F.lit(0).alias("f"), F.lit(1).alias("i"))
    )
    per_tuple = signed.groupBy(*keys, "h1", "h2").agg(F.sum("f").alias("f"), F.sum("i").alias("i"))
    return per_tuple.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.sum("f").cast("bigint").alias("full_rows"),
        F.sum("i").cast("bigint").alias("incremental_rows"),
        F.sum(F.greatest(F.col("f") - F.col("i"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("i") - F.col("f"), F.lit(0))).cast("bigint").alias("extra_rows"),
    )
