"""Catalog operators: which parks to fetch, the name index, and catalog history.

Inputs are classified catalog lines (:func:`classify_catalog_lines`) or the
silver park rows (:func:`catalog_parks`), which keep each park's document
position (``file_path, line_no, park_pos``) and ``region``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.json import as_long, json_array, json_kind, json_scalar

# Service address and path template of the per-park waits document.
DEFAULT_BASE_URL = "https://waits.api.example.test"
DEFAULT_PATH_TEMPLATE = "/parks/{park_id}/queue_times.json"


def entry_ids(entry: Column) -> Column:
    """Ids a catalog entry asks to fetch, in order (ARRAY<BIGINT>).

    An entry with a ``parks`` key yields its parks' ids; one without yields its
    own id.  A null or empty ``parks``, and ids that are missing, null or not
    integers, yield nothing.
    """
    has_parks = json_kind(entry, "$.parks").isNotNull()
    children = F.transform(json_array(entry, "$.parks"), lambda p: as_long(json_scalar(p, "$.id")))
    own = F.array(as_long(json_scalar(entry, "$.id")))
    ids = F.when(has_parks, children).otherwise(own)
    return F.filter(F.coalesce(ids, F.array_repeat(F.lit(None).cast("bigint"), 0)), lambda x: x.isNotNull())


def landed_ids(classified: DataFrame) -> DataFrame:
    """Discovered ids of every visible landed catalog file, in document order.

    Columns: file_path, region, snapshot, line_no, seq, park_id.  ``seq`` is the
    0-based position in the file's list.  The window is partitioned by file, so
    it reuses the file-keyed distribution of the version resolution.
    """
    lines = classified.where(F.col("visible") & (F.col("status") == "ok"))
    per_id = lines.select(
        "file_path", "region", F.col("snapshot_ts").alias("snapshot"), "line_no",
        F.posexplode(entry_ids(F.col("doc"))).alias("pos", "park_id"),
    )
    order = Window.partitionBy("file_path").orderBy("line_no", "pos")
    return per_id.select(
        "file_path", "region", "snapshot", "line_no",
        (F.row_number().over(order) - 1).cast("int").alias("seq"),
        "park_id",
    )


def body_ids(catalogs: DataFrame) -> DataFrame:
    """Discovered ids of catalog bodies held one per row (column ``body``).

    Everything happens inside the row: entries are expanded, their ids
    concatenated in document order and numbered.  No shuffle.
    """
    entries = json_array(F.try_parse_json(F.col("body")), "$")
    ids = F.flatten(F.transform(entries, entry_ids))
    keep = [c for c in catalogs.columns if c != "body"]
    return catalogs.select(*keep, F.posexplode(ids).alias("seq", "park_id")).withColumn(
        "seq", F.col("seq").cast("int")
    )


def catalog_files(classified: DataFrame) -> DataFrame:
    """One row per visible catalog file with a valid minute: file_path, region, snapshot."""
    return (
        classified.where(F.col("visible") & F.col("snapshot_ts").isNotNull())
        .select("file_path", "region", F.col("snapshot_ts").alias("snapshot"))
        .distinct()
    )


def latest_files(classified: DataFrame) -> DataFrame:
    """Per region, the visible catalog file with the greatest valid minute.

    The per-region maximum is a tiny aggregate (one row per region), joined
    back on (region, snapshot); the optimizer broadcasts it when small.
    """
    files = catalog_files(classified).where(F.col("region").isNotNull())
    newest = files.groupBy("region").agg(F.max("snapshot").alias("snapshot"))
    return files.join(newest, ["region", "snapshot"], "left_semi")


def latest_ids(classified: DataFrame) -> DataFrame:
    """Discovered ids of the latest catalog of each region: region, seq, park_id."""
    latest = latest_files(classified).select("file_path")
    return landed_ids(classified).join(latest, "file_path", "left_semi").select("region", "seq", "park_id")


def latest_parks(parks: DataFrame, classified: DataFrame) -> DataFrame:
    """Silver park rows that come from the latest catalog of each region."""
    return parks.join(latest_files(classified).select("file_path"), "file_path", "left_semi")


def name_index(latest_park_rows: DataFrame) -> DataFrame:
    """Name-to-id index: per exact park_name, the id of its last occurrence in
    document order (region, line_no, position in parks).  An aggregate with
    partial (map-side) combination; no ordering of the whole input."""
    named = latest_park_rows.where(F.col("park_id").isNotNull() & F.col("park_name").isNotNull())
    return named.groupBy("park_name").agg(
        F.max_by("park_id", F.struct("region", "line_no", "park_pos")).alias("park_id")
    )


def resolve_names(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the index's id to each request's exact ``park_name`` (NULL if unknown)."""
    return requests.join(index, "park_name", "left")


def first_ids(ids: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` ids of each catalog (rows with seq < n)."""
    return ids.where(F.col("seq") < n)


def request_urls(ids: DataFrame, base: str = DEFAULT_BASE_URL, template: str = DEFAULT_PATH_TEMPLATE) -> DataFrame:
    """Each id's URL: the base followed by the path template with the id filled in."""
    head, _, tail = template.partition("{park_id}")
    url = F.concat(F.lit(base.rstrip("/") + head), F.col("park_id").cast("string"), F.lit(tail))
    return ids.withColumn("url", url)


def park_counts(classified: DataFrame) -> DataFrame:
    """Per visible catalog file with a valid minute: discovered ids and nested parks."""
    per_line = classified.where(F.col("visible") & F.col("snapshot_ts").isNotNull()).select(
        "file_path",
        F.col("snapshot_ts").alias("snapshot"),
        F.coalesce(F.size(entry_ids(F.col("doc"))), F.lit(0)).alias("ids"),
        F.coalesce(F.col("parks_count"), F.lit(0)).alias("parks"),
        F.col("doc").isNotNull().alias("ok"),
    )
    return per_line.groupBy("file_path", "snapshot").agg(
        F.sum(F.when(F.col("ok"), F.col("ids")).otherwise(0)).cast("bigint").alias("discovered_ids"),
        F.sum("parks").cast("bigint").alias("nested_parks"),
    )


def snapshot_diff(classified: DataFrame) -> DataFrame:
    """Parks added to or removed from each region's catalog between consecutive files."""
    files = catalog_files(classified).where(F.col("region").isNotNull())
    by_time = Window.partitionBy("region").orderBy("snapshot", "file_path")
    pairs = files.select(
        "region", "file_path", "snapshot", F.lag("file_path").over(by_time).alias("prev_path")
    ).where(F.col("prev_path").isNotNull())
    ids = landed_ids(classified).select("file_path", "park_id").distinct()
    cur = pairs.join(ids, "file_path")
    prev = pairs.join(ids.withColumnRenamed("file_path", "prev_path"), "prev_path")
    added = cur.join(
        ids.withColumnRenamed("file_path", "prev_path"), ["prev_path", "park_id"], "left_anti"
    ).select("region", "snapshot", "park_id", F.lit("added").alias("change"))
    removed = prev.join(ids, ["file_path", "park_id"], "left_anti").select(
        "region", "snapshot", "park_id", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def first_last_seen(ids: DataFrame) -> DataFrame:
    """Per park id: first and last catalog minute, distinct files and regions listing it."""
    return ids.groupBy("park_id").agg(
        F.min("snapshot").alias("first_seen"),
        F.max("snapshot").alias("last_seen"),
        F.countDistinct("file_path").alias("snapshots"),
        F.countDistinct("region").alias("regions"),
    )


def repeated_ids(ids: DataFrame) -> DataFrame:
    """(file, park id) pairs listed at least twice in one catalog file."""
    return (
        ids.groupBy("file_path", "snapshot", "park_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select("file_path", "snapshot", "park_id", "occurrences")
    )


def quality_report(parks: DataFrame) -> DataFrame:
    """Per catalog minute: parks with missing or implausible ids, places and zones."""
    lat, lon = F.col("latitude"), F.col("longitude")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return parks.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("parks"),
        n(F.col("park_id").isNull()).alias("missing_id"),
        n(~F.col("has_coordinates")).alias("missing_coordinates"),
        n((lat == 0) & (lon == 0)).alias("zero_coordinates"),
        n((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)).alias("out_of_range"),
        n(F.col("timezone").isNull()).alias("missing_timezone"),
        n(F.col("timezone") == "").alias("empty_timezone"),
    )


def name_collisions(latest_park_rows: DataFrame) -> DataFrame:
    """Exact park names used by at least two distinct park ids."""
    named = latest_park_rows.where(F.col("park_id").isNotNull() & F.col("park_name").isNotNull())
    return (
        named.select("park_name", "park_id").distinct()
        .groupBy("park_name")
        .agg(F.sort_array(F.collect_list("park_id")).alias("park_ids"), F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
    )


ATTRIBUTES = ["park_name", "continent", "country", "latitude", "longitude", "timezone"]


def attribute_history(parks: DataFrame) -> DataFrame:
    """Versions of each park's attributes with the interval in which each held.

    Per (park, minute) the first occurrence in document order is kept (an
    aggregate); consecutive snapshots with equal attributes (NULL equal to NULL)
    form one version.  Windows are keyed by park and hold one small row per
    snapshot of that park.
    """
    keyed = parks.where(F.col("park_id").isNotNull())
    first = keyed.groupBy("park_id", "loaded_at").agg(
        F.min_by(F.struct(*ATTRIBUTES), F.struct("file_path", "line_no", "park_pos")).alias("a")
    )
    by_time = Window.partitionBy("park_id").orderBy("loaded_at")
    prev = F.lag("a").over(by_time)
    flagged = first.select(
        "park_id", "loaded_at", "a",
        F.when(prev.isNull() | ~prev.eqNullSafe(F.col("a")), 1).otherwise(0).alias("starts"),
    )
    grouped = flagged.withColumn("version", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    versions = grouped.groupBy("park_id", "version").agg(
        F.min("loaded_at").alias("valid_from"),
        F.count(F.lit(1)).alias("snapshots"),
        F.first("a").alias("a"),
    )
    nxt = Window.partitionBy("park_id").orderBy("valid_from")
    return versions.select(
        "park_id", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"), "snapshots",
        *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES],
    )
