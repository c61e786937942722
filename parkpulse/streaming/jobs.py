"""Streaming maintenance of the silver tables, the live board, alerts, windows and health.

Every query keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Table updates are idempotent: a micro-batch that is
retried after a failure replaces the same files' (or keys') rows with the same
rows, so it is never applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkpulse.operators import fetch
from parkpulse.operators.flatten import observed_rides
from parkpulse.operators.observations import (
    current_board,
    keyed_rides,
    last_of_day,
    observations,
    status_changes,
    turns_of_day,
)
from parkpulse.plans import incremental, refresh, tables
from parkpulse.sources.landed import classify_catalog_lines, current_lines

FIVE_MINUTES = "5 minutes"


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=FIVE_MINUTES)


def _start(frame: DataFrame, apply, checkpoint: str, once: bool) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def _live_root(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/live/{name}"


# ---- silver tables -------------------------------------------------------------


def start_wait_refresh(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the ride-waits table current: each micro-batch replaces, per landed
    file, that file's rows by the rows of its newest version."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not tables.exists(spark, refresh.waits_root(warehouse)):
            refresh.refresh_ride_waits(batch, warehouse, keep_rejects=False)
        else:
            incremental.merge_waits(spark, warehouse, current_lines(batch, spread=False))

    return _start(stream, apply, checkpoint, once)


def start_catalog_refresh(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the park-catalog table current, replacing rows per landed file."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not tables.exists(spark, refresh.catalog_root(warehouse)):
            refresh.refresh_park_catalog(batch, warehouse, keep_rejects=False)
        else:
            current = classify_catalog_lines(batch).where(F.col("visible") & F.col("snapshot_ts").isNotNull())
            incremental.merge_catalog(spark, warehouse, current)

    return _start(stream, apply, checkpoint, once)


# ---- live board and alerts -----------------------------------------------------

OBSERVED = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("park_id", T.LongType()),
        T.StructField("ride_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("wait_time", T.LongType()),
    ]
)
LAST_OF_DAY = T.StructType(OBSERVED.fields[1:])
TURNS = T.StructType([*OBSERVED.fields[1:4], T.StructField("state", T.BooleanType())])


def _dates(frame: DataFrame, column: str) -> list[dt.date]:
    return sorted(r[0] for r in frame.select(F.to_date(column)).distinct().collect() if r[0] is not None)


def _read_dates(spark: SparkSession, root: str, schema: T.StructType, dates: list[dt.date]) -> DataFrame:
    return tables.read(spark, root, schema, with_date=True).where(F.col("date").isin(dates)).drop("date")


def _observe(batch: DataFrame, root: str) -> list[dt.date]:
    """Replace, file by file, what the table under ``root`` holds of each ride.

    A ride that a re-landed file no longer reports goes with the file's earlier
    version.  A ride that a file reports twice has two rows; the summaries unite them,
    so that rows are written where their lines are parsed.  Returns the dates that the batch touched.
    """
    spark = batch.sparkSession
    scanned = current_lines(batch)
    dates = _dates(scanned, "snapshot_ts")
    if dates:
        fresh = keyed_rides(observed_rides(refresh.placed_wait_lines(scanned))).select(*OBSERVED.fieldNames())
        kept = _read_dates(spark, root, OBSERVED, dates).join(scanned.select("file_path").distinct(), "file_path", "left_anti")
        tables.overwrite_dates(kept.unionByName(fresh), root, F.to_date("timestamp"), dates)
    return dates


def _start_daily(stream: DataFrame, root: str, schema: T.StructType, summary, checkpoint: str, once: bool) -> StreamingQuery:
    """Keep, for each date, a ``summary`` of that date's observations.  A batch
    rewrites only the dates of its files, however long the history is."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        dates = _observe(batch, f"{root}/_observations")
        if dates:
            rows = _read_dates(batch.sparkSession, f"{root}/_observations", OBSERVED, dates)
            tables.overwrite_dates(summary(rows).select(*schema.fieldNames()), root, F.to_date("timestamp"), dates)

    return _start(stream, apply, checkpoint, once)


def start_wait_board(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Live board: each ride's last observation of every day; :func:`read_board`
    picks the latest.  Versions of a file are expected in landing order."""
    return _start_daily(stream, _live_root(warehouse, "wait_board"), LAST_OF_DAY, last_of_day, checkpoint, once)


def read_board(spark: SparkSession, warehouse: str) -> DataFrame:
    """Latest status and wait of every ride."""
    return current_board(tables.read(spark, _live_root(warehouse, "wait_board"), LAST_OF_DAY))


def start_closure_alerts(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Openings and closings: each day's first known state of a ride and every
    turn after it; :func:`read_alerts` joins the days.  Versions of a file are
    expected in landing order."""
    return _start_daily(
        stream, _live_root(warehouse, "closure_alerts"), TURNS, lambda rows: turns_of_day(observations(rows)), checkpoint, once
    )


def read_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every opening and closing so far."""
    return status_changes(tables.read(spark, _live_root(warehouse, "closure_alerts"), TURNS))


# ---- fetch health ---------------------------------------------------------------

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)
HEALTH = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("requested", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("not_found", T.LongType()),
        T.StructField("http_error", T.LongType()),
        T.StructField("bad_json", T.LongType()),
        T.StructField("transport_error", T.LongType()),
        T.StructField("valid_share", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def _replace_keys(spark: SparkSession, root: str, schema: T.StructType, fresh: DataFrame, keys: list[str], date_col: str):
    old = tables.read(spark, root, schema)
    merged = old.join(fresh.select(*keys).distinct(), keys, "left_anti").unionByName(fresh.select(*schema.fieldNames()))
    tables.replace(merged, root, F.to_date(date_col))


def start_fetch_health(stream: DataFrame, warehouse: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-run fetch health, fed by the attempt log as it grows.  A request's
    later attempts may arrive in later batches: the request table keeps each
    request's highest attempt, and the runs a batch touches are re-summarised."""
    root = _live_root(warehouse, "fetch_health")
    req_root = f"{root}/_requests"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = batch.groupBy("request_id").agg(
            F.max_by(F.struct("run_id", "region", "target", "attempt", "outcome", "http_status", "body", "sent_at"), "attempt").alias("a")
        ).select("request_id", "a.*")
        status = fetch.classify_response(F.col("outcome"), F.col("http_status"), F.col("body"))
        fresh = latest.withColumn("status", status).withColumn("valid", fetch.payload_validity(F.col("status"), F.col("body")))
        fresh = fresh.select(*REQUESTS.fieldNames())
        # A run takes minutes, so its requests lie on these dates.
        touched = sorted({d + dt.timedelta(days=n) for d in _dates(fresh, "sent_at") for n in (-1, 0, 1)})
        if not touched:
            return
        both = _read_dates(spark, req_root, REQUESTS, touched).unionByName(fresh)
        best = both.groupBy("request_id").agg(F.max_by(F.struct(*REQUESTS.fieldNames()), "attempt").alias("r")).select("r.*")
        tables.overwrite_dates(best, req_root, F.to_date("sent_at"), touched)
        runs = fresh.where(F.col("target") == "park").select("run_id", "region").distinct()
        reqs = _read_dates(spark, req_root, REQUESTS, touched).where(F.col("target") == "park").join(runs, ["run_id", "region"], "left_semi")
        summary = reqs.groupBy("run_id", "region").agg(
            F.count(F.lit(1)).alias("requested"),
            F.count(F.when(F.col("valid"), 1)).alias("valid"),
            *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in fetch.STATUSES[1:]],
            F.to_date(F.min("sent_at")).alias("run_date"),
        ).withColumn("valid_share", F.col("valid") / F.col("requested"))
        _replace_keys(spark, root, HEALTH, summary, ["run_id", "region"], "run_date")

    return _start(stream, apply, checkpoint, once)


def read_fetch_health(spark: SparkSession, warehouse: str) -> DataFrame:
    return tables.read(spark, _live_root(warehouse, "fetch_health"), HEALTH).drop("run_date")
