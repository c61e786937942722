"""Aggregate views of the ride-waits rows: per park, day, land, ride and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.schemas import RIDE_WAITS_COLUMNS


SAMPLE_PARTS = 256
"""Parts in which a group's sample is first drawn."""


def counted_wait(require_non_negative: bool = True) -> Column:
    """The wait of a row that counts towards averages: the ride is open and the
    wait is known (and not negative)."""
    cond = F.col("is_open") & F.col("wait_time").isNotNull()
    if require_non_negative:
        cond = cond & (F.col("wait_time") >= 0)
    return F.when(cond, F.col("wait_time"))


def day_of(ts: str = "timestamp") -> Column:
    return F.to_date(F.col(ts))


def dedup_observations(rows: DataFrame) -> DataFrame:
    """Distinct ten-column rows (NULL equal to NULL) with their number of copies."""
    return rows.groupBy(*RIDE_WAITS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_elements(rows: DataFrame) -> DataFrame:
    """Rides reported more than once in one park snapshot."""
    keyed = rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull())
    root = F.col("land_id").isNull() & (F.col("land_name") == "General")
    agg = keyed.groupBy("timestamp", "park_id", "ride_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(root, 1)).alias("root_rows"),
        F.countDistinct("land_id").alias("lands"),
    )
    return agg.where(F.col("occurrences") >= 2).select(
        "timestamp", "park_id", "ride_id", "occurrences", "root_rows",
        (F.col("occurrences") - F.col("root_rows")).alias("land_rows"), "lands",
    )


def stale_updates(rows: DataFrame, stale_minutes: float = 60, future_minutes: float = 5) -> DataFrame:
    """Rows whose last update is far behind (stale) or ahead of (future) the snapshot."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("last_updated")).cast("double") / 60_000_000
    kind = F.when(lag > stale_minutes, "stale").when(lag < -future_minutes, "future")
    return (
        rows.where(F.col("last_updated").isNotNull())
        .select("park_id", "ride_id", "timestamp", "last_updated", lag.alias("lag_minutes"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def park_daily_summary(rows: DataFrame) -> DataFrame:
    """Daily operating picture per park."""
    w = counted_wait()
    return (
        rows.where(F.col("park_id").isNotNull())
        .groupBy("park_id", day_of().alias("day"))
        .agg(
            F.countDistinct("timestamp").alias("snapshots"),
            F.count(F.lit(1)).alias("ride_rows"),
            F.countDistinct("ride_id").alias("distinct_rides"),
            F.count(F.when(F.col("is_open"), 1)).alias("open_rows"),
            F.avg(w).alias("avg_wait"),
            F.max(w).alias("max_wait"),
            F.count(F.when(F.col("wait_time_category") == "Long", 1)).alias("long_rows"),
        )
    )


def daily_rank(summary: DataFrame) -> DataFrame:
    """Dense rank of parks by average wait within each day (one row per park per day)."""
    ranked = summary.where(F.col("avg_wait").isNotNull())
    w = Window.partitionBy("day").orderBy(F.col("avg_wait").desc())
    return ranked.select("day", "park_id", "avg_wait", F.dense_rank().over(w).cast("int").alias("wait_rank"))


def category_share(rows: DataFrame) -> DataFrame:
    """Split of each park-day's rows across the wait categories."""
    counts = (
        rows.where(F.col("park_id").isNotNull())
        .groupBy("park_id", day_of().alias("day"), "wait_time_category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    total = F.sum("row_count").over(Window.partitionBy("park_id", "day"))
    return counts.withColumn("share", F.col("row_count") / total)


def land_summary(rows: DataFrame) -> DataFrame:
    """Per park and land (root rides form land NULL, 'General'): rows, rides, average wait."""
    return (
        rows.where(F.col("park_id").isNotNull())
        .groupBy("park_id", "land_id", "land_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("ride_id").alias("distinct_rides"),
            F.avg(counted_wait()).alias("avg_wait"),
        )
    )


def top_waits(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` rides with the longest observed wait (a top-k report).

    Rides are first reduced to one row per (day, ride); the ranking window then
    holds one day's rides, a small set regardless of how many snapshots exist.
    """
    w = counted_wait(require_non_negative=False)
    per_ride = (
        rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull() & w.isNotNull())
        .groupBy(day_of().alias("day"), "park_id", "ride_id")
        .agg(F.max("wait_time").alias("max_wait"))
    )
    order = Window.partitionBy("day").orderBy(F.col("max_wait").desc(), "park_id", "ride_id")
    return (
        per_ride.withColumn("wait_rank", F.row_number().over(order).cast("int"))
        .where(F.col("wait_rank") <= k)
        .select("day", "wait_rank", "park_id", "ride_id", "max_wait")
    )


def canonical_names(rows: DataFrame) -> DataFrame:
    """Each ride's most reported name (ties to the smallest text) and its name variants."""
    named = rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull() & F.col("ride_name").isNotNull())
    counts = named.groupBy("park_id", "ride_id", "ride_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("park_id", "ride_id").agg(
        F.min_by("ride_name", F.struct((-F.col("n")).alias("neg"), F.col("ride_name"))).alias("name"),
        F.count(F.lit(1)).alias("variants"),
    )


def wait_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile wait per ride (rank error
    about 1/accuracy of the count), with the exact count."""
    w = counted_wait()
    q = F.percentile_approx(w, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull() & w.isNotNull())
        .groupBy("park_id", "ride_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "park_id", "ride_id", "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def distinct_rides_per_day(rows: DataFrame) -> DataFrame:
    """Distinct rides per day and park, and per day over all parks.

    The rows are first reduced to their distinct (day, park, ride) keys, a
    set that grows with the ride catalogue, not with the number of snapshots;
    the all-parks figure is the sum over parks, since pairs from different
    parks are distinct.
    """
    keys = (
        rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull())
        .select(day_of().alias("day"), "park_id", "ride_id")
        .distinct()
    )
    per_park = keys.groupBy("day", "park_id").agg(F.count(F.lit(1)).alias("distinct_rides"))
    overall = per_park.groupBy("day").agg(F.sum("distinct_rides").cast("bigint").alias("distinct_rides"))
    return per_park.unionByName(overall.select("day", F.lit(None).cast("bigint").alias("park_id"), "distinct_rides"))


def stratified_sample(rows: DataFrame, per_group: int = 100, seed: int = 7, by: str = "park_id") -> DataFrame:
    """Up to ``per_group`` rows per group, drawn uniformly without replacement.

    Every row gets a uniform key, a hash of the seed and the row (which should
    hold where it came from), so a seed repeats its draw whatever the layout of
    the data; a group's sample is its rows with the ``per_group`` smallest keys.
    Identical rows share a key and count as often as they occur.  The smallest
    keys are found in parts of each group first, so no task sorts a large group.
    """
    keyed = rows.where(F.col(by).isNotNull()).withColumns(
        {"_u": F.xxhash64(F.lit(seed), *rows.columns), "_part": F.pmod(F.spark_partition_id(), F.lit(SAMPLE_PARTS))})
    for keys in ([by, "_part"], [by]):
        order = Window.partitionBy(*keys).orderBy("_u")
        keyed = keyed.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_group).drop("_r")
    return keyed.drop("_u", "_part")
