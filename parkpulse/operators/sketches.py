"""Distinct counts over any range of dates, from small stored summaries.

The rides that ran on a day are kept as a sketch for each park.  Sketches of
several days or parks merge into that of all their rides together, in which a
ride that ran on several days counts once, so no period reads the history again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.operators.observations import keyed_rides

PRECISION = 14
"""Binary logarithm of a sketch's registers: a standard error of 0.8 %, and 16 kB
for a full sketch.  Counts up to some hundreds are exact and take a few bytes each."""


def daily_rides(rows: DataFrame) -> DataFrame:
    """park_id, day (UTC) and the sketch of the rides reported open on it."""
    ride = F.concat_ws(":", F.col("park_id").cast("string"), F.col("ride_id").cast("string"))
    return keyed_rides(rows).where("is_open").groupBy("park_id", F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg(ride, PRECISION).alias("rides"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_union_agg("rides").alias("rides"))


def rides_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct rides that ran from ``first`` to ``last``: park_id (NULL for all parks
    together) and distinct_rides."""
    parks = _merged(summaries.where(F.col("day").between(first, last)), "park_id")
    every = _merged(parks.select(F.lit(None).cast("bigint").alias("park_id"), "rides"), "park_id")
    return parks.unionByName(every).select("park_id", F.hll_sketch_estimate("rides").alias("distinct_rides"))


def rides_per_period(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct rides in the periods of so many days that end on each date.

    Output: last_day, days, park_id (NULL for all parks together), distinct_rides,
    for every date from the first to the last one with a summary; periods without
    any ride give no row.  Each summary is sent to the periods it lies in.
    """
    end = summaries.agg(F.max("day")).first()[0]
    together = _merged(summaries, "day").withColumn("park_id", F.lit(None).cast("bigint"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    periods = summaries.unionByName(together).select("park_id", "day", "rides", length)
    last_day = F.explode(F.sequence("day", F.least(F.date_add("day", F.col("days") - 1), F.lit(end).cast("date"))))
    return _merged(periods.select("park_id", "rides", "days", last_day.alias("last_day")), "last_day", "days", "park_id").select(
        "last_day", "days", "park_id", F.hll_sketch_estimate("rides").alias("distinct_rides"))
