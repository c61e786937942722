"""Fetching, re-aimed to tables: outcomes of logged requests and their effects.

The collector retries only transport errors (timeouts, connection errors), at
most three attempts; a status error or a body that is not JSON is final.  All
operators here work on the attempt log or on a table of fetched responses, so
they run the same over one run or years of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.json import as_long, is_object_line, json_array, json_kind, json_scalar, parse_line
from parkpulse.functions.time import minute_keys

STATUSES = ["ok", "not_found", "http_error", "bad_json", "transport_error"]

# Final outcome of every logged request, in DuckDB SQL over a view named
# fetch_log: a statement of what request_outcomes computes, used in tests.
FETCH_OUTCOMES_SQL = """
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n
    FROM fetch_log
)
SELECT request_id, run_id, region, target, park_id, CAST(n AS INTEGER) AS attempts,
       CASE WHEN outcome IN ('timeout', 'connect_error') THEN 'transport_error'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status IS NOT NULL AND (http_status < 200 OR http_status > 299) THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            ELSE 'ok' END AS status,
       http_status, sent_at AS finished_at
FROM ranked
WHERE rn = 1
"""


def classify_response(outcome: Column, http_status: Column, body: Column) -> Column:
    """Final status of a request from its last attempt."""
    return (
        F.when(outcome.isin("timeout", "connect_error"), "transport_error")
        .when(http_status == 404, "not_found")
        .when(http_status.isNotNull() & ((http_status < 200) | (http_status > 299)), "http_error")
        .when(parse_line(body).isNull(), "bad_json")
        .otherwise("ok")
    )


def request_outcomes(log: DataFrame) -> DataFrame:
    """One row per request: attempts, final status, final http status and time,
    plus the final body.  A single aggregate keyed by request id."""
    final = F.max_by(
        F.struct("run_id", "region", "target", "park_id", "outcome", "http_status", "sent_at", "body"), "attempt"
    )
    agg = log.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("attempts"), final.alias("f"))

    def f(name: str) -> Column:
        return F.col(f"f.{name}")

    return agg.select(
        "request_id",
        f("run_id").alias("run_id"),
        f("region").alias("region"),
        f("target").alias("target"),
        f("park_id").alias("park_id"),
        "attempts",
        classify_response(f("outcome"), f("http_status"), f("body")).alias("status"),
        f("http_status").alias("http_status"),
        f("sent_at").alias("finished_at"),
        f("body").alias("body"),
    )


def payload_validity(status: Column, body: Column) -> Column:
    """A usable payload: status ok and a JSON object (``{}`` included) or a non-empty array."""
    arr = json_array(F.try_parse_json(body), "$")
    is_obj = is_object_line(body)
    return (status == "ok") & (is_obj | F.coalesce(F.size(arr) > 0, F.lit(False)))


def with_validity(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("valid", payload_validity(F.col("status"), F.col("body")))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per (run, region) with park requests: requested, valid and failures by kind."""
    parks = with_validity(outcomes.where(F.col("target") == "park"))
    agg = parks.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES[1:]],
    )
    return agg.withColumn("valid_share", F.col("valid") / F.col("requested"))


def _catalog_requests(outcomes: DataFrame) -> DataFrame:
    """One catalog request per (run, region): the last one if a run logged several."""
    cats = outcomes.where(F.col("target") == "catalog")
    pick = F.max_by(F.struct("status", "body", "finished_at", "request_id"), F.struct("finished_at", "request_id"))
    return cats.groupBy("run_id", "region").agg(pick.alias("c")).select(
        "run_id", "region",
        F.col("c.status").alias("catalog_status"),
        F.col("c.body").alias("body"),
        F.col("c.finished_at").alias("finished_at"),
        F.col("c.request_id").alias("request_id"),
    )


def gate_decisions(outcomes: DataFrame) -> DataFrame:
    """Which gate stopped each run: catalog_failed, catalog_empty, no_valid_payload or refresh."""
    cats = _catalog_requests(outcomes)
    entries = json_array(F.try_parse_json(F.col("body")), "$")
    summary = run_summary(outcomes).select("run_id", "region", "valid")
    joined = cats.join(summary, ["run_id", "region"], "left")
    decision = (
        F.when((F.col("catalog_status") != "ok") | entries.isNull(), "catalog_failed")
        .when(F.size(entries) == 0, "catalog_empty")
        .when(F.coalesce(F.col("valid"), F.lit(0)) == 0, "no_valid_payload")
        .otherwise("refresh")
    )
    return joined.select("run_id", "region", decision.alias("decision"))


def error_breakdown(outcomes: DataFrame) -> DataFrame:
    """Requests by (region, target, final status), with retries and share."""
    agg = outcomes.groupBy("region", "target", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
    )
    total = F.sum("requests").over(Window.partitionBy("region", "target"))
    return agg.withColumn("share", F.col("requests") / total)


def park_reliability(outcomes: DataFrame) -> DataFrame:
    """Per park: requests, usable payloads, failures and the last usable fetch."""
    parks = with_validity(outcomes.where(F.col("target") == "park"))
    return parks.groupBy("park_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("status") == "not_found", 1)).alias("not_found"),
        F.count(F.when(F.col("status") == "transport_error", 1)).alias("transport_error"),
        (F.count(F.when(F.col("valid"), 1)) / F.count(F.lit(1))).alias("valid_share"),
        F.max(F.when(F.col("valid"), F.col("finished_at"))).alias("last_valid_at"),
    )


def concurrency_profile(log: DataFrame) -> DataFrame:
    """How many park requests of a run and region were in flight at once.

    A request is in flight from its first to its final attempt, both
    inclusive.  A sweep over start (+1) and end (-1) events, starts before ends
    at equal instants, gives the peak; the window holds one run's requests.
    """
    reqs = (
        log.where(F.col("target") == "park")
        .groupBy("run_id", "region", "request_id")
        .agg(F.min("sent_at").alias("start"), F.max_by("sent_at", "attempt").alias("end"))
    )
    events = reqs.select(
        "run_id", "region",
        F.explode(F.array(
            F.struct(F.col("start").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")),
            F.struct(F.col("end").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")),
        )).alias("e"),
    )
    sweep = Window.partitionBy("run_id", "region").orderBy("e.t", "e.kind").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select("run_id", "region", F.sum("e.delta").over(sweep).alias("in_flight"))
    peaks = running.groupBy("run_id", "region").agg(F.max("in_flight").alias("max_in_flight"))
    spans = reqs.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.max("end").cast("double") - F.min("start").cast("double")).alias("span_seconds"),
    )
    return spans.join(peaks, ["run_id", "region"]).select(
        "run_id", "region", "requests", F.col("max_in_flight").cast("bigint"), "span_seconds"
    )


def catalog_entries(outcomes: DataFrame) -> DataFrame:
    """Entries of every successful catalog body that is a JSON array, in order."""
    cats = outcomes.where((F.col("target") == "catalog") & (F.col("status") == "ok"))
    entries = json_array(F.try_parse_json(F.col("body")), "$")
    per_entry = cats.select(
        "request_id", "run_id", "region", "finished_at", F.posexplode(entries).alias("entry_pos", "e")
    )
    e = F.col("e")
    return per_entry.select(
        "request_id", "run_id", "region", "finished_at",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        as_long(json_scalar(e, "$.id")).alias("entry_id"),
        json_scalar(e, "$.name").alias("entry_name"),
        F.coalesce(json_kind(e, "$.parks").isNotNull(), F.lit(False)).alias("has_parks_key"),
        F.size(json_array(e, "$.parks")).alias("_n"),
        json_array(e, "$.parks").isNotNull().alias("_arr"),
        F.to_json(e).alias("line"),
    ).withColumn("parks_count", F.when(F.col("_arr"), F.col("_n")).cast("int")).drop("_n", "_arr")


def _minute_path(source: str, ts: Column, name: Column) -> Column:
    y, mo, d, h, mi = minute_keys(ts)
    return F.concat(
        F.lit(f"source={source}/year="), y, F.lit("/month="), mo, F.lit("/day="), d,
        F.lit("/hour="), h, F.lit("/minute="), mi, F.lit("/"), name,
    )


def catalog_lines(entries: DataFrame) -> DataFrame:
    """Landing rows of each fetched catalog: one line per entry under the UTC
    minute of the fetch, file ``parks_list_<region>.json``."""
    name = F.concat(F.lit("parks_list_"), F.col("region"), F.lit(".json"))
    return entries.select(
        _minute_path("parks_metadata", F.col("finished_at"), name).alias("file_path"),
        F.col("entry_pos").alias("line_no"),
        "request_id",
        F.col("finished_at").alias("landed_at"),
        "line",
    )


def last_write(lines: DataFrame) -> DataFrame:
    """Of several requests that land the same file, the lines of the latest."""
    winners = lines.groupBy("file_path").agg(F.max_by("request_id", F.struct("landed_at", "request_id")).alias("request_id"))
    return lines.join(winners, ["file_path", "request_id"], "left_semi")


def tag_payloads(outcomes: DataFrame) -> DataFrame:
    """Landing rows of usable park payloads, last write winning per file.

    An object becomes one line with ``park_id`` set to the requested id
    (replacing any it had); an array becomes one untagged line per element.
    The file is ``park_<id>.json`` under the UTC minute of the final attempt.
    When several requests map to one file only the latest (then the greater
    request id) is kept: an aggregate over small keys, joined back.
    """
    valid = with_validity(outcomes.where(F.col("target") == "park")).where(F.col("valid"))
    name = F.concat(F.lit("park_"), F.col("park_id").cast("string"), F.lit(".json"))
    valid = valid.withColumn("file_path", _minute_path("queue_times", F.col("finished_at"), name))
    winners = valid.groupBy("file_path").agg(
        F.max_by("request_id", F.struct("finished_at", "request_id")).alias("request_id")
    )
    chosen = valid.join(winners, ["file_path", "request_id"], "left_semi")
    doc = F.try_parse_json(F.col("body"))
    # Through VARIANT, a key that the object repeats is left once, with its last value.
    fields = F.from_json(F.to_json(doc), "map<string,variant>")
    tagged = F.to_json(
        F.map_concat(
            F.map_filter(fields, lambda k, v: k != "park_id"),
            F.create_map(F.lit("park_id"), F.col("park_id").cast("variant")),
        )
    )
    lines = F.when(is_object_line(F.col("body")), F.array(tagged)).otherwise(
        F.transform(json_array(doc, "$"), lambda e: F.to_json(e))
    )
    out = chosen.select(
        "file_path", "request_id", F.col("finished_at").alias("landed_at"),
        F.posexplode(lines).alias("line_no", "line"),
    )
    return out.select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        "request_id",
        as_long(json_scalar(F.try_parse_json(F.col("line")), "$.park_id")).alias("park_id"),
        "line",
        "landed_at",
    )
