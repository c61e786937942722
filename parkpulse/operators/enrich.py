"""Ride rows joined to catalog attributes: as-of lookups, roll-ups, local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkpulse.operators.summaries import counted_wait

CATALOG_ATTRS = ["park_name", "continent", "country", "timezone"]


def first_entries(parks: DataFrame) -> DataFrame:
    """Per (park, catalog minute) the first entry in document order
    (file, line, position in parks): park_id, loaded_at and its attributes."""
    keyed = parks.where(F.col("park_id").isNotNull())
    return keyed.groupBy("park_id", "loaded_at").agg(
        F.min_by(F.struct(*CATALOG_ATTRS), F.struct("file_path", "line_no", "park_pos")).alias("a")
    ).select("park_id", "loaded_at", *[F.col(f"a.{c}").alias(c) for c in CATALOG_ATTRS])


def as_of_entries(rows: DataFrame, parks: DataFrame) -> DataFrame:
    """For each distinct (park_id, timestamp) of ``rows``, the catalog entry of that
    park with the greatest ``loaded_at <= timestamp`` (first in document order).

    Both sides are first reduced to one row per (park, minute), so the window
    that carries the last known entry forward holds a park's minutes, not its
    ride rows: a park with a large share of all rows stays a small partition.
    """
    entries = first_entries(parks)
    keys = rows.where(F.col("park_id").isNotNull()).select("park_id", "timestamp").distinct()
    marker = F.struct(F.col("loaded_at").alias("catalog_loaded_at"), *[F.col(c) for c in CATALOG_ATTRS])
    events = entries.select(
        "park_id", F.col("loaded_at").alias("t"), F.lit(0).alias("kind"), marker.alias("entry")
    ).unionByName(
        keys.select("park_id", F.col("timestamp").alias("t"), F.lit(1).alias("kind"),
                    F.lit(None).cast(entries.select(marker.alias("m")).schema["m"].dataType).alias("entry"))
    )
    carry = Window.partitionBy("park_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.select(
        "park_id", "t", "kind", F.last("entry", ignorenulls=True).over(carry).alias("entry")
    ).where(F.col("kind") == 1)
    return matched.select(
        "park_id", F.col("t").alias("timestamp"),
        F.col("entry.catalog_loaded_at").alias("catalog_loaded_at"),
        *[F.col(f"entry.{c}").alias(c) for c in CATALOG_ATTRS],
    )


def with_park_attributes(rows: DataFrame, parks: DataFrame) -> DataFrame:
    """Every ride row once, with the as-of catalog attributes of its park."""
    matched = as_of_entries(rows, parks)
    return rows.join(matched, ["park_id", "timestamp"], "left")


def continent_rollup(enriched: DataFrame) -> DataFrame:
    """Average open-ride wait by (continent, country, park), with roll-ups."""
    counted = enriched.where(F.col("is_open") & (F.col("wait_time") >= 0))
    agg = counted.rollup("continent", "country", "park_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("wait_time").alias("avg_wait"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("rollup_level"), "continent", "country", "park_id", "row_count", "avg_wait")


def category_cube(enriched: DataFrame) -> DataFrame:
    """Observation counts by (continent, wait category) with every subtotal."""
    agg = enriched.cube("continent", "wait_time_category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.grouping("continent").alias("gc"),
        F.grouping("wait_time_category").alias("gw"),
    )
    return agg.select(
        "continent", "wait_time_category",
        (F.col("gc") == 1).alias("is_continent_total"),
        (F.col("gw") == 1).alias("is_category_total"),
        "row_count",
    )


def known_zones(spark: SparkSession) -> DataFrame:
    """Time-zone names the JVM (and so Spark's time functions) knows; a fixed
    set of a few hundred names."""
    ids = sorted(str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(z,) for z in ids], "timezone STRING")


def park_zones(latest_park_rows: DataFrame) -> DataFrame:
    """Each park's time zone: from its first occurrence in the latest catalogs
    (region, line, position), kept only when it is a known zone name."""
    spark = latest_park_rows.sparkSession
    first = latest_park_rows.where(F.col("park_id").isNotNull()).groupBy("park_id").agg(
        F.min_by("timezone", F.struct("region", "line_no", "park_pos")).alias("timezone")
    )
    return first.join(F.broadcast(known_zones(spark)), "timezone", "left_semi")


def local_hour_rows(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows that count towards wait profiles, with the hour of the park's local day
    (daylight saving included); parks without a known zone are left out."""
    w = counted_wait()
    counted = rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull() & w.isNotNull())
    return counted.join(zones, "park_id").withColumn(
        "local_hour", F.hour(F.from_utc_timestamp("timestamp", F.col("timezone"))).cast("int")
    )


def hourly_profile(local_rows: DataFrame) -> DataFrame:
    """Observations and mean wait per (park, ride, local hour)."""
    return local_rows.groupBy("park_id", "ride_id", "local_hour").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("wait_time").alias("avg_wait")
    )


def peak_hours(local_rows: DataFrame) -> DataFrame:
    """Per park, the local hour with the longest mean wait over all its rides
    (ties to the earliest hour)."""
    per_hour = local_rows.groupBy("park_id", "local_hour").agg(F.avg("wait_time").alias("avg_wait"))
    best = per_hour.groupBy("park_id").agg(
        F.max_by(F.struct("local_hour", "avg_wait"), F.struct("avg_wait", (-F.col("local_hour")).alias("h"))).alias("b")
    )
    return best.select("park_id", F.col("b.local_hour").alias("peak_hour"), F.col("b.avg_wait").alias("avg_wait"))
