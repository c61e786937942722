"""Average waits per park and window, kept in the stream's own state.

The state holds, for each landed file, the newest version that arrived in time.
The files of a window share a few entries, since each entry costs a call.  An entry
has a timer for the moment when its window is final; it then gives its counts and is
forgotten.  All entries of a window do so in the same batch, which writes the window once.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parkpulse.functions.json import as_bool, as_long, is_object_line, json_scalar, parse_line
from parkpulse.functions.time import minute_keys, partition_minute
from parkpulse.plans import tables
from parkpulse.schemas import LANDED_LINES, PARTITION_COLUMNS
from parkpulse.streaming.jobs import _live_root, _start

WINDOWS = T.StructType(
    [
        T.StructField("park_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rides", T.LongType()),
        T.StructField("avg_wait", T.DoubleType()),
    ]
)
SHARES = 4
"""Entries among which the files of a window are dealt."""
PARTS = "park_id BIGINT, window_start TIMESTAMP, rides BIGINT, total BIGINT"


def _line_counts() -> list[Column]:
    """park_id of a parsed waits line, and the waits of its open rides."""
    rides = "array<struct<is_open:string,wait_time:string>>"
    lands = F.try_variant_get("doc", "$.lands", f"array<struct<rides:{rides}>>")
    every = F.concat(F.array(F.try_variant_get("doc", "$.rides", rides)), F.coalesce(lands["rides"], F.array().cast(f"array<{rides}>")))
    wait = F.transform(F.flatten(F.filter(every, lambda r: r.isNotNull())), lambda r: F.when(as_bool(r["is_open"]), as_long(r["wait_time"])))
    return [as_long(json_scalar(F.col("doc"), "$.park_id")).alias("park_id"), F.filter(wait, lambda w: w >= 0).alias("waits")]


def _newest_versions(close_after_ms: int):
    """Keep what the newest version of each file counts; give it when the timer is due."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, _ = key
        files = json.loads(state.get[0]) if state.exists else {}
        if state.hasTimedOut:
            state.remove()
            rows = [(int(p), start, n, total) for _, parts in files.values() for p, (n, total) in parts.items()]
            yield pd.DataFrame(rows, columns=["park_id", "window_start", "rides", "total"])
            return
        for batch in batches:
            for path, version, park, rides, total in batch[["file_path", "version", "park_id", "rides", "total"]].itertuples(index=False):
                if path not in files or version > files[path][0]:
                    files[path] = (int(version), {})
                newest, parts = files[path]
                if version == newest and rides:
                    n, sum_of_waits = parts.get(str(int(park)), (0, 0))
                    parts[str(int(park))] = (n + int(rides), sum_of_waits + int(total))
        state.update((json.dumps(files),))
        state.setTimeoutTimestamp(int(start.timestamp() * 1000) + close_after_ms)

    return update


def start_windowed_waits(
    stream: DataFrame,
    warehouse: str,
    checkpoint: str,
    once: bool = True,
    window: dt.timedelta = dt.timedelta(minutes=15),
    lateness: dt.timedelta = dt.timedelta(minutes=30),
    disorder: dt.timedelta = dt.timedelta(minutes=30),
) -> StreamingQuery:
    """Mean wait of open rides per park and 15-minute window (aligned to the hour).

    A file version counts towards a window when it became visible no later than
    ``lateness`` after the window closed; a later one is dropped and leaves the
    earlier one in force.  Versions may reach the stream out of order, up to
    ``disorder`` behind the newest one; a window is written once, when nothing
    that counts can still arrive.  When the input ends, ``land_end_marker`` closes
    the last windows.
    """
    root = _live_root(warehouse, "park_waits_15m")
    seconds = int(window.total_seconds())
    opened = F.unix_seconds(partition_minute())
    final_after = window + lateness

    lines = stream.withWatermark("landed_at", f"{int(disorder.total_seconds())} seconds").select(
        "file_path", "landed_at", F.timestamp_seconds(opened - F.pmod(opened, F.lit(seconds))).alias("window_start"), "line")
    in_time = lines.where(F.col("landed_at") <= F.col("window_start") + F.expr(f"INTERVAL {int(final_after.total_seconds())} SECONDS"))
    # Spark can't merge steps across explode, so each line is parsed once.
    parsed = in_time.select("*", F.explode(F.array(F.when(is_object_line(F.col("line")), parse_line(F.col("line"))))).alias("doc"))
    counted = parsed.select("file_path", "landed_at", "window_start", *_line_counts()).select(
        "file_path", F.pmod(F.xxhash64("file_path"), F.lit(SHARES)).alias("share"), "window_start", "landed_at", F.unix_micros("landed_at").alias("version"), F.coalesce("park_id", F.lit(0)).alias("park_id"),
        F.when(F.col("park_id").isNotNull(), F.size("waits")).otherwise(0).alias("rides"),
        F.aggregate("waits", F.lit(0).cast("bigint"), lambda total, w: total + w).alias("total"))
    parts = counted.groupBy("window_start", "share").applyInPandasWithState(
        _newest_versions(int(final_after.total_seconds() * 1000)), PARTS, "files STRING", "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = batch.groupBy("park_id", "window_start").agg(
            F.sum("rides").alias("rides"), (F.sum("total") / F.sum("rides")).alias("avg_wait")).persist()
        dates = [r["d"] for r in final.select(F.to_date("window_start").alias("d")).distinct().collect()]
        if dates:
            old = tables.read(spark, root, WINDOWS, with_date=True).where(F.col("date").isin(dates)).drop("date")
            # A batch that is tried again replaces what it wrote.
            kept = old.join(final.select("park_id", "window_start"), ["park_id", "window_start"], "left_anti")
            tables.overwrite_dates(kept.unionByName(final), root, F.to_date("window_start"), dates)
        final.unpersist()

    return _start(parts, write, checkpoint, once)


def land_end_marker(spark: SparkSession, folder: str, landed_at: dt.datetime) -> None:
    """Add an empty file to the landing log in ``folder``.  It tells the streams that
    read the log that nothing much older will come."""
    at = F.lit(landed_at).cast("timestamp")
    keys = minute_keys(at)
    path = F.concat_ws("/", F.lit("source=queue_times"), *[F.concat(F.lit(f"{n}="), k) for n, k in zip(PARTITION_COLUMNS, keys, strict=True)], F.lit("end.json"))
    row = spark.range(1).select(
        F.lit(-1).alias("line_id"), path.alias("file_path"), *keys, F.lit(0).alias("line_no"), at.alias("landed_at"), F.lit("{}").alias("line"))
    row.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_LINES]).write.mode("append").parquet(folder)


def read_windowed_waits(spark: SparkSession, warehouse: str) -> DataFrame:
    return tables.read(spark, _live_root(warehouse, "park_waits_15m"), WINDOWS)
