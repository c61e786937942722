"""Notices for those who asked to watch a park: when it next opened.

Two streams feed two tables: requests to watch, and the moments at which parks
were open.  Neither waits for the other.  A request stays until its park opens,
and a file that is landed again corrects the notices that rest on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkpulse.operators.catalog import resolve_names
from parkpulse.operators.observations import observations
from parkpulse.plans import tables
from parkpulse.schemas import WATCH_REQUESTS
from parkpulse.streaming.jobs import _dates, _live_root, _read_dates, _start, _start_daily

OPENED = T.StructType(
    [
        T.StructField("park_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("rides_open", T.LongType()),
    ]
)


def start_park_openings(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep every snapshot at which a park had open rides, and how many.  Versions of a
    file are expected in landing order."""

    def opened(rows: DataFrame) -> DataFrame:
        return observations(rows.where("is_open")).groupBy("park_id", "timestamp").agg(F.count(F.lit(1)).alias("rides_open"))

    return _start_daily(stream, _live_root(warehouse, "park_openings"), OPENED, opened, checkpoint, once)


def start_watch_requests(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep every request once, however often it was submitted."""
    root = _live_root(warehouse, "watch_requests")

    def apply(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch, "requested_at")
        if dates:
            known = _read_dates(batch.sparkSession, root, WATCH_REQUESTS, dates)
            every = known.unionByName(batch.select(*WATCH_REQUESTS.fieldNames())).dropDuplicates(["watch_id"])
            tables.overwrite_dates(every, root, F.to_date("requested_at"), dates)

    return _start(stream, apply, checkpoint, once)


def first_openings(requests: DataFrame, opened: DataFrame) -> DataFrame:
    """The first snapshot at or after each request at which its park was open.

    Requests without a park, or whose park has not opened since, give no row.  A
    park's days are searched first, then the snapshots of the day found, so requests
    are joined on equal keys only and meet one row each.
    """
    by_day = opened.groupBy("park_id", F.to_date("timestamp").alias("day")).agg(
        F.max("timestamp").alias("last"), F.collect_list(F.struct("timestamp", "rides_open")).alias("moments"))
    days = by_day.groupBy("park_id").agg(F.collect_list(F.struct("day", "last")).alias("days"))
    dated = requests.join(days, "park_id").select(
        *requests.columns, F.array_min(F.filter("days", lambda d: d["last"] >= F.col("requested_at")))["day"].alias("day"))
    first = F.array_min(F.filter("moments", lambda m: m["timestamp"] >= F.col("requested_at")))
    return dated.join(by_day, ["park_id", "day"]).withColumn("first", first).select(
        "watch_id", "park_id", "requested_at", F.col("first.timestamp").alias("opened_at"), F.col("first.rides_open").alias("rides_open"))


def read_notices(spark: SparkSession, warehouse: str, index: DataFrame) -> DataFrame:
    """One notice for each answered request; ``index`` maps park names to ids."""
    requests = tables.read(spark, _live_root(warehouse, "watch_requests"), WATCH_REQUESTS)
    return first_openings(resolve_names(requests, index), tables.read(spark, _live_root(warehouse, "park_openings"), OPENED))
