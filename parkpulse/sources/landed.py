"""Landed lines: current file versions, partition minutes and line status.

A landed file can be landed more than once (a park listed twice, a retry, a
second collector).  Its current version is the one with the greatest
``landed_at``; older versions stay in the landing log but are not visible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse import fs
from parkpulse.functions.json import as_long, declared_fields, is_object_line, json_array, json_kind, json_scalar, parse_line, typed
from parkpulse.functions.paths import file_region
from parkpulse.functions.time import partition_minute
from parkpulse.schemas import BRONZE_TABLES, PARTITION_COLUMNS
from parkpulse.session import small_side


LINES_PER_PART = 8_000
"""Lines that one task parses at most, or about so: some 50 MB of JSON."""


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing log stored as Parquet (one row per landed line)."""
    return spark.read.parquet(path)


def landed_months(spark: SparkSession, root: str, source: str) -> list[str]:
    """The month folders under ``root/source=<source>/``, as ``year=<year>/month=<month>``."""
    folder = f"{root.rstrip('/')}/source={source}"
    years = [name for name in fs.list_names(spark, folder) if name.startswith("year=")]
    return [f"{year}/{name}" for year in years for name in fs.list_names(spark, f"{folder}/{year}") if name.startswith("month=")]


def read_landed_folders(spark: SparkSession, root: str, source: str, month: str = "") -> DataFrame:
    """The files landed under ``root/source=<source>/`` as a table, or those of one
    of its :func:`landed_months`.

    Output: the fields declared for the source (JSON ones as text, NULL when
    missing or null), the folder values exactly as the folders spell them, and
    ``corrupt``: the line, where it is no JSON object and so has no fields.

    Lines are read as text and parsed after.  Spark's JSON source would take a list
    for several rows and pass over text that follows an object.
    """
    folder = f"{root.rstrip('/')}/source={source}"
    names = [f"{name} STRING" for name in PARTITION_COLUMNS]
    # Spark reads a path as a pattern; a month is the name of a folder.
    path = f"{folder}/{re.sub(r'([][{}*?\\])', r'\\\1', month)}" if month else folder
    lines = spark.read.schema(f"line STRING, {', '.join(names)}").option("lineSep", "\n").option("basePath", folder).text(path)
    parsed = lines.withColumn("doc", F.when(is_object_line(F.col("line")), parse_line(F.col("line"))))

    def field(name: str, kind: str) -> Column:
        value = F.try_variant_get("doc", f"$.{name}", "variant")
        text = F.when(~F.is_variant_null(value), F.to_json(value)) if kind == "JSON" else typed(json_scalar(value), kind.lower())
        return text.alias(name)

    return parsed.select(
        *[field(name, kind) for name, kind in BRONZE_TABLES[source]], *PARTITION_COLUMNS,
        F.when(F.col("doc").isNull(), F.col("line")).alias("corrupt"))


def line_parts(lines: DataFrame) -> int:
    """Into how many parts lines are dealt for parsing: their number grows with the
    lines, so that a task takes as long and as much memory on a long history as on a
    short one."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return max(2 * cores, -(-lines.count() // LINES_PER_PART))


def _spread(lines: DataFrame) -> DataFrame:
    """Deal lines to more tasks where few would read them.  Stored JSON is small for
    the work of parsing it, and a file can hold few parts that Spark reads apart."""
    files = len(lines.inputFiles())
    if not files:
        return lines
    parts = line_parts(lines)
    few = files < lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(parts, "file_path") if few or parts > 2 * lines.rdd.getNumPartitions() else lines


def with_versions(lines: DataFrame, spread: bool = True) -> DataFrame:
    """Add ``visible`` (row of its file's current version) and ``snapshot_ts``.

    Few files are landed more than once.  They are found by file path and landing
    time alone, and joined to the lines, so that the lines themselves stay where
    they are read.  ``spread`` is not needed for lines that are dealt out later.
    """
    landings = lines.groupBy("file_path").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("latest"))
    again = small_side(landings.where("first < latest").select("file_path", "latest"), "landed_again", 150)
    return (_spread(lines) if spread else lines).join(again, "file_path", "left").select(
        *lines.columns, (F.col("landed_at") == F.coalesce("latest", "landed_at")).alias("visible"),
        partition_minute().alias("snapshot_ts"))


def current_lines(lines: DataFrame, spread: bool = True) -> DataFrame:
    """Lines of current file versions with a valid minute, not parsed yet.

    Enough to tell which files and dates a batch touches; :func:`wait_facts` parses them.
    """
    return with_versions(lines, spread).where(F.col("visible") & F.col("snapshot_ts").isNotNull())


def _parsed(versioned: DataFrame) -> DataFrame:
    """Lines of :func:`with_versions` and ``_v``, the parsed line.

    Spark moves filters towards the scan, and with them the expressions that they
    test.  It can't move them past ``explode``, so each line is parsed once, after
    the lines were dealt out.
    """
    return versioned.select("*", F.explode(F.array(parse_line(F.col("line")))).alias("_v"))


def _status(v: Column) -> Column:
    return (
        F.when(F.col("snapshot_ts").isNull(), "bad_partition")
        .when(v.isNull(), "malformed")
        .when(~is_object_line(F.col("line")), "not_object")
        .otherwise("ok")
    )


def _count(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def classify_wait_lines(lines: DataFrame) -> DataFrame:
    """Landing-log rows of waits files with version, status and top-level facts.

    Adds ``visible, snapshot_ts, status, doc`` (the parsed VARIANT, NULL unless
    ok), ``park_id, lands_count, root_rides_count``.
    """
    return wait_facts(with_versions(lines))


def wait_facts(versioned: DataFrame) -> DataFrame:
    """What :func:`classify_wait_lines` adds, for lines whose versions are known."""
    x = _parsed(versioned)
    x = x.withColumn("status", _status(F.col("_v")))
    doc = F.when(F.col("status") == "ok", F.col("_v"))
    x = x.withColumn("doc", doc).drop("_v")
    d = F.col("doc")
    return x.select(
        "*",
        as_long(json_scalar(d, "$.park_id")).alias("park_id"),
        _count(json_array(d, "$.lands")).alias("lands_count"),
        _count(json_array(d, "$.rides")).alias("root_rides_count"),
    )


def wait_documents(versioned: DataFrame, rides: str) -> DataFrame:
    """Lines of :func:`with_versions` with ``status``, ``park_id`` and their rides, of
    which only the fields that the type ``rides`` names are read.

    Lines in which all of these have their declared types hold them in ``plain``.
    Others, which are few, have a ``doc`` as in :func:`wait_facts`.
    """
    fields = f"park_id:bigint,lands:array<struct<id:bigint,name:string,rides:{rides}>>,rides:{rides}"
    # As in _parsed, explode keeps Spark from reading a line once for each use.
    found = F.when(F.col("snapshot_ts").isNotNull(), declared_fields(F.col("line"), fields, ("lands", "rides")))
    x = versioned.select("*", F.explode(F.array(found)).alias("plain"))
    x = x.select("*", F.explode(F.array(F.when(F.col("plain").isNull(), parse_line(F.col("line"))))).alias("_v"))
    x = x.withColumn("status", F.when(F.col("plain").isNotNull(), "ok").otherwise(_status(F.col("_v"))))
    x = x.withColumn("doc", F.when(F.col("status") == "ok", F.col("_v"))).drop("_v")
    return x.withColumn("park_id", F.coalesce("plain.park_id", as_long(json_scalar(F.col("doc"), "$.park_id"))))


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """Landing-log rows of catalog files with version, status and entry facts.

    Adds ``visible, snapshot_ts, status, doc, region, entry_id, has_parks_key,
    parks_count``.
    """
    x = _parsed(with_versions(lines))
    x = x.withColumn("status", _status(F.col("_v")))
    x = x.withColumn("doc", F.when(F.col("status") == "ok", F.col("_v"))).drop("_v")
    d = F.col("doc")
    return x.select(
        "*",
        file_region(F.col("file_path")).alias("region"),
        as_long(json_scalar(d, "$.id")).alias("entry_id"),
        F.when(d.isNotNull(), json_kind(d, "$.parks").isNotNull()).alias("has_parks_key"),
        _count(json_array(d, "$.parks")).alias("parks_count"),
    )


def usable(classified: DataFrame) -> DataFrame:
    """Visible lines: the input of the silver tables.

    Lines whose status is not 'ok' carry a NULL ``doc`` and so yield no silver
    rows.  Filtering on the status here would make Spark parse every line twice
    (once in the pushed-down filter, once in the projection).
    """
    return classified.where(F.col("visible"))


def rejected(classified: DataFrame) -> DataFrame:
    """Visible lines that are not usable, with the reason, for quarantine."""
    return classified.where(F.col("visible") & (F.col("status") != "ok")).select(
        "line_id", "file_path", "year", "month", "day", "hour", "minute", "line_no", "landed_at",
        F.col("status").alias("reason"), "line",
    )


def classified_facts(classified: DataFrame) -> DataFrame:
    """Classified lines without their parsed documents; only rejected lines keep
    their text, so that the facts can be stored and read twice."""
    kept = F.when(F.col("visible") & (F.col("status") != "ok"), F.col("line"))
    return classified.drop("doc").withColumn("line", kept)


def scan_wait_lines(classified: DataFrame) -> DataFrame:
    """Every waits landing-log row, classified (public view)."""
    return classified.select(
        "line_id", "file_path", "visible", "snapshot_ts", "status",
        F.col("park_id").cast("bigint"),
        F.col("lands_count").cast("int"),
        F.col("root_rides_count").cast("int"),
    )


def scan_catalog_lines(classified: DataFrame) -> DataFrame:
    """Every catalog landing-log row, classified (public view)."""
    return classified.select(
        "line_id", "file_path", "line_no", "visible", "snapshot_ts", "status",
        "entry_id", "has_parks_key", F.col("parks_count").cast("int"),
    )


def versions_as_of(lines: DataFrame, cutoff) -> DataFrame:
    """The landing log as it stood at ``cutoff``: only versions landed by then."""
    return lines.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
