"""Collector runs: fetched live, or replayed from a table of fetched responses.

Per run and region: the catalog is fetched and landed (one line per entry),
park ids are discovered, parks are fetched, usable payloads are tagged and
landed, and both silver tables are rebuilt when at least one payload was
usable.  An empty or failed catalog stops the run; no usable payload skips the
refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.json import json_array
from parkpulse.operators import fetch
from parkpulse.operators.catalog import body_ids, request_urls
from parkpulse.plans import refresh
from parkpulse.schemas import LANDED_LINES
from parkpulse.session import staged
from parkpulse.sources import bronze


def run_summaries(outcomes: DataFrame) -> DataFrame:
    """One row per (run, region) with a catalog request: the run's gates and counts."""
    cats = fetch._catalog_requests(outcomes)
    entries = json_array(F.try_parse_json(F.col("body")), "$")
    cats = cats.select(
        "run_id", "region", "catalog_status",
        F.when((F.col("catalog_status") == "ok") & entries.isNotNull(), F.size(entries)).otherwise(0)
        .cast("bigint").alias("catalog_entries"),
    )
    parks = fetch.with_validity(outcomes.where(F.col("target") == "park"))
    arr = json_array(F.try_parse_json(F.col("body")), "$")
    lines = F.when(F.col("valid"), F.when(arr.isNotNull(), F.size(arr)).otherwise(1)).otherwise(0)
    per_run = parks.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("ids_requested"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_payloads"),
        F.sum(lines).cast("bigint").alias("landed_lines"),
    )
    out = cats.join(per_run, ["run_id", "region"], "left").fillna(0, ["ids_requested", "valid_payloads", "landed_lines"])
    return out.select(
        "run_id", "region", "catalog_status", "catalog_entries", "ids_requested", "valid_payloads", "landed_lines",
        (F.col("valid_payloads") > 0).alias("refreshed"),
    )


def landed_lines(outcomes: DataFrame) -> DataFrame:
    """Landing-log rows the runs produce: catalog entries and tagged payloads,
    stamped with the time their fetch finished."""
    catalog = fetch.catalog_lines(fetch.catalog_entries(outcomes))
    payloads = fetch.tag_payloads(outcomes).select("file_path", "line_no", "request_id", "landed_at", "line")
    both = catalog.unionByName(payloads)
    parts = F.regexp_extract(
        "file_path", r"year=([^/]*)/month=([^/]*)/day=([^/]*)/hour=([^/]*)/minute=([^/]*)/", 0
    )
    cols = {
        name: F.regexp_extract("file_path", rf"{name}=([^/]*)/", 1)
        for name in ("year", "month", "day", "hour", "minute")
    }
    return both.select(
        F.xxhash64("file_path", "landed_at", "line_no", "request_id").alias("line_id"),
        "file_path", *[cols[n].alias(n) for n in cols], F.col("line_no").cast("int"), "landed_at", "line",
    ).where(parts != "").select(*LANDED_LINES.fieldNames())


def land_outcomes(outcomes: DataFrame, root: str) -> DataFrame:
    """Land what the requests returned as newline-delimited JSON under ``root``: each
    catalog with a line for each entry, and each usable payload with its park id.
    Returns (file_path, request_id, lines) of the files written."""
    columns = ["file_path", "line_no", "request_id", "line"]
    catalogs = fetch.last_write(fetch.catalog_lines(fetch.catalog_entries(outcomes))).select(*columns)
    lines = staged(catalogs.unionByName(fetch.tag_payloads(outcomes).select(*columns)), "landing_lines")
    bronze.land_ndjson(lines, root).count()
    return lines.groupBy("file_path", "request_id").agg(F.count("*").alias("lines"))


def collect(runs: DataFrame, fetcher: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Fetch each region's catalog, then the waits of every park it lists, and land both.

    ``runs`` holds run_id, region and the catalog's url.  ``fetcher`` makes the
    requests of a table (such as ``sources.http.fetch_documents``); besides
    request_id and url it is given run_id, region, target, park_id and seq, the
    park's place in the catalog.  A park listed twice is fetched twice.  A catalog
    that fails or is empty stops its run.

    Output: a row for each request with its outcome, the file it landed and the
    lines in it (NULL and 0 if it landed none, or another request wrote the file
    later).  Responses are stored as they arrive, so no step fetches again.
    """
    about = ["request_id", "run_id", "region", "target", "park_id", "seq"]

    def fetched(requests: DataFrame, name: str) -> DataFrame:
        number = 2 * F.monotonically_increasing_id() + (F.col("target") == "park").cast("long")  # no two share one
        requests = staged(requests.withColumn("request_id", number), f"{name}_requests")
        return requests.select(*about).join(staged(fetcher(requests), name), "request_id").withColumnRenamed("fetched_at", "finished_at")

    catalogs = fetched(runs.select(
        "run_id", "region", F.lit("catalog").alias("target"), F.lit(None).cast("bigint").alias("park_id"), F.lit(-1).alias("seq"), "url"), "catalogs")
    ids = body_ids(catalogs.where("status = 'ok'").select("run_id", "region", "body"))
    parks = fetched(request_urls(ids).withColumn("target", F.lit("park")), "parks")
    outcomes = catalogs.unionByName(parks)
    landed = land_outcomes(outcomes, root)
    return outcomes.drop("body").join(landed, "request_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))


def replay_runs(
    log: DataFrame, wait_history: DataFrame, catalog_history: DataFrame, warehouse: str, landing: str
) -> DataFrame:
    """Replay every logged run: land its files under ``landing`` (and list their
    lines in a landing log beside them), then rebuild both silver tables over the history plus all
    lines landed up to the last run that reached the refresh.  Successive full
    rebuilds end in the same tables as one rebuild after the last of them.
    Returns the per-run summaries."""
    outcomes = staged(fetch.request_outcomes(log), "outcomes")
    summary = run_summaries(outcomes)
    land_outcomes(outcomes, f"{landing}/files")
    landing = f"{landing}/log"
    landed_lines(outcomes).write.mode("append").parquet(landing)
    spark = log.sparkSession
    last = summary.where("refreshed").agg(F.max("run_id")).first()[0]
    if last is not None:
        landed = spark.read.schema(LANDED_LINES).parquet(landing)
        cutoff = outcomes.where(F.col("run_id") <= last).agg(F.max("finished_at")).first()[0]
        landed = landed.where(F.col("landed_at") <= F.lit(cutoff))
        waits = wait_history.unionByName(landed.where(F.col("file_path").startswith("source=queue_times/")))
        cats = catalog_history.unionByName(landed.where(F.col("file_path").startswith("source=parks_metadata/")))
        refresh.refresh_silver(waits, cats, warehouse)
    return summary
