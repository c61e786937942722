"""Landing-log inventory: versions, partitions, lateness and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.paths import file_park_id, file_source
from parkpulse.functions.time import partition_minute
from parkpulse.sources.landed import with_versions

PARTS = ["year", "month", "day", "hour", "minute"]


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per landed file path: versions, first and current landing, lines of the current version."""
    per_version = lines.groupBy("file_path", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    return per_version.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("current_landed_at"),
        F.max_by("lines", "landed_at").alias("current_lines"),
    ).select(
        "file_path", file_source(F.col("file_path")).alias("source"),
        "versions", "first_landed_at", "current_landed_at", "current_lines",
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """Rows of the current version of every file."""
    return with_versions(lines).where("visible").select(*lines.columns)


def late_versions(lines: DataFrame, min_delay_seconds: float = 300) -> DataFrame:
    """File versions that became visible more than ``min_delay_seconds`` after
    the start of the minute they are filed under."""
    versions = lines.groupBy("file_path", *PARTS, "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    ts = partition_minute()
    delay = (F.unix_micros("landed_at") - F.unix_micros("snapshot_ts")).cast("double") / 1_000_000
    return (
        versions.withColumn("snapshot_ts", ts)
        .where(F.col("snapshot_ts").isNotNull())
        .select(
            "file_path", file_source(F.col("file_path")).alias("source"), "snapshot_ts", "landed_at",
            delay.alias("delay_seconds"), "lines",
        )
        .where(F.col("delay_seconds") > min_delay_seconds)
    )


def partition_inventory(lines: DataFrame) -> DataFrame:
    """Files, versions and lines per (source, minute folder), raw strings kept."""
    latest = F.max("landed_at").over(Window.partitionBy("file_path"))
    x = lines.select(
        file_source(F.col("file_path")).alias("source"), *PARTS, "file_path", "landed_at",
        (F.col("landed_at") == latest).alias("visible"),
    )
    return x.groupBy("source", *PARTS).agg(
        F.countDistinct("file_path").alias("files"),
        F.countDistinct("file_path", "landed_at").alias("versions"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("visible"), 1)).alias("visible_lines"),
    ).withColumn("valid", partition_minute().isNotNull())


def waits_files(lines: DataFrame) -> DataFrame:
    """Visible waits files with a valid minute: file_path, park_id (from the name), snapshot."""
    latest = F.max("landed_at").over(Window.partitionBy("file_path"))
    return (
        lines.withColumn("_latest", latest)
        .where(F.col("landed_at") == F.col("_latest"))
        .select("file_path", file_park_id(F.col("file_path")).alias("park_id"), partition_minute().alias("snapshot"))
        .where(F.col("snapshot").isNotNull() & F.col("park_id").isNotNull())
        .distinct()
    )


def snapshot_completeness(files: DataFrame, expected_per_hour: int = 12) -> DataFrame:
    """Per park and UTC hour between its first and last snapshot: snapshots landed and missing."""
    minutes = files.select("park_id", "snapshot").distinct()
    hours = minutes.withColumn("hour_start", F.date_trunc("hour", "snapshot"))
    counts = hours.groupBy("park_id", "hour_start").agg(F.count(F.lit(1)).alias("snapshots"))
    spans = hours.groupBy("park_id").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = spans.select(
        "park_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    filled = grid.join(counts, ["park_id", "hour_start"], "left").fillna(0, ["snapshots"])
    return filled.select(
        "park_id", "hour_start", "snapshots",
        F.greatest(F.lit(0), F.lit(expected_per_hour) - F.col("snapshots")).cast("bigint").alias("missing"),
    )


def orphan_parks(files: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Parks with landed waits that no landed catalog ever listed."""
    listed = catalog_ids.select("park_id").distinct()
    return (
        files.join(listed, "park_id", "left_anti")
        .groupBy("park_id")
        .agg(
            F.countDistinct("file_path").alias("files"),
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )


def parks_without_waits(latest_ids: DataFrame, wait_lines: DataFrame) -> DataFrame:
    """(region, park) of the latest catalogs with no waits file ever landed."""
    landed = wait_lines.select(file_park_id(F.col("file_path")).alias("park_id")).where(
        F.col("park_id").isNotNull()
    ).distinct()
    return latest_ids.select("region", "park_id").distinct().join(landed, "park_id", "left_anti").select(
        "region", "park_id"
    )
