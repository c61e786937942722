"""Date-partitioned Parquet tables that are replaced or patched safely.

A table folder holds immutable write batches and a list of manifests::

    <root>/data/batch=<id>/date=YYYY-MM-DD/part-*.parquet
    <root>/_manifests/<version>.json      {"date": "data/batch=<id>/date=...", ...}

The newest manifest names the one folder that holds each date.  A writer first
writes a complete batch, then publishes a new manifest with a create-only
write, so readers see either the old table or the new one, never a half
written one; a failed write leaves the previous manifest in force.  A full
replace points every date at the new batch; a partial write (merge, backfill)
repoints only the dates it touched and drops dates that became empty.  Old
batches are never rewritten, so no job deletes files it did not make.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkpulse import fs

PART = "date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
"""Name that Spark gives the folder of rows without a date."""


def _manifest_dir(root: str) -> str:
    return f"{root}/_manifests"


def current_manifest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """(version, {date: folder}) of the newest manifest; (0, {}) without a table."""
    names = [n for n in fs.list_names(spark, _manifest_dir(root)) if n.endswith(".json")]
    if not names:
        return 0, {}
    latest = max(names)
    return int(latest[:-5]), json.loads(fs.read_text(spark, f"{_manifest_dir(root)}/{latest}"))


def exists(spark: SparkSession, root: str) -> bool:
    return current_manifest(spark, root)[0] > 0


def _publish(spark: SparkSession, root: str, version: int, mapping: dict[str, str]) -> None:
    body = json.dumps(dict(sorted(mapping.items())), indent=0)
    fs.write_new_text(spark, f"{_manifest_dir(root)}/{version:020d}.json", body)


def _write_batch(
    df: DataFrame, root: str, cluster_by: Iterable[str], obs: Observation, placed: bool = False
) -> tuple[str, dict[str, str]]:
    """Write ``df`` (which carries the ``date`` column) as a new batch; return the
    batch folder and the date folders it produced.  ``obs`` counts the rows as
    they are written (placed after the range sampling, which reads the input too),
    and those of them that have a date.  ``placed`` rows lie in ranges of the keys
    already and are only sorted."""
    spark = df.sparkSession
    batch = f"batch={uuid.uuid4().hex}"
    path = f"{root}/data/{batch}"
    keys = list(cluster_by)
    out = df
    if keys:
        # Range partitioning on the clustering keys keeps each task on a narrow
        # slice of dates (few files per date) and yields sorted files whose
        # min/max statistics allow skipping.  Keys are fine grained, so no
        # single value pins a large share of rows to one task.
        out = out if placed else out.repartitionByRange(*keys)
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.count(PART).alias("dated"))
    if keys:
        # The date comes first, as Spark would else sort again to write date folders.
        out = out.sortWithinPartitions(*dict.fromkeys([PART, *keys]))
    try:
        out.write.mode("errorifexists").partitionBy(PART).parquet(path)
    except Exception:
        fs.delete_own(spark, path)
        raise
    dates = [n.split("=", 1)[1] for n in fs.list_names(spark, path) if n.startswith(f"{PART}=")]
    return path, {d: f"data/{batch}/{PART}={d}" for d in dates}


def replace(
    df: DataFrame,
    root: str,
    date_of: Column,
    cluster_by: Iterable[str] = (),
    placed: bool = False,
    inspect: Callable[[DataFrame], None] | None = None,
) -> int:
    """Replace the whole table with ``df``, partitioned by ``date_of``.

    ``placed`` rows lie in ranges of ``cluster_by`` already.  ``inspect`` is given the
    written rows before the table changes; if it raises, the table stays as it was.
    Rows without a date are then for inspection only and no part of the table.
    Returns the number of rows written (observed during the write itself).
    """
    spark = df.sparkSession
    version, _ = current_manifest(spark, root)
    obs = Observation("rows_written")
    dated = df.withColumn(PART, date_of)
    path, mapping = _write_batch(dated, root, cluster_by, obs, placed)
    if inspect:
        try:
            inspect(spark.read.schema(dated.schema).parquet(path))
        except Exception:
            fs.delete_own(spark, path)
            raise
        mapping.pop(NO_DATE, None)
    _publish(spark, root, version + 1, mapping)
    return int(obs.get.get("dated" if inspect else "rows", 0) or 0)


def overwrite_dates(
    df: DataFrame,
    root: str,
    date_of: Column,
    dates: Iterable,
    cluster_by: Iterable[str] = (),
    placed: bool = False,
) -> int:
    """Replace only the given dates with the rows of ``df`` (whose dates must lie
    among them); a given date without rows is removed.  Other dates keep their
    folders untouched.  ``placed`` is as for :func:`replace`.  Returns the number of
    rows written."""
    spark = df.sparkSession
    version, mapping = current_manifest(spark, root)
    touched = {str(d) for d in dates}
    obs = Observation("rows_written")
    _, written = _write_batch(df.withColumn(PART, date_of), root, cluster_by, obs, placed)
    stray = set(written) - touched
    if stray:
        raise ValueError(f"rows fall on dates outside the ones being replaced: {sorted(stray)[:5]}")
    merged = {d: p for d, p in mapping.items() if d not in touched}
    merged.update(written)
    _publish(spark, root, version + 1, merged)
    return int(obs.get.get("rows", 0) or 0)


def read(spark: SparkSession, root: str, schema: T.StructType, with_date: bool = False) -> DataFrame:
    """The table as its newest manifest describes it (an empty frame if none)."""
    _, mapping = current_manifest(spark, root)
    full = T.StructType(
        list(schema.fields) + [T.StructField("batch", T.StringType()), T.StructField(PART, T.DateType())]
    )
    if not mapping:
        df = spark.createDataFrame([], full)
    else:
        paths = [f"{root}/{p}" for _, p in sorted(mapping.items())]
        df = spark.read.schema(full).option("basePath", f"{root}/data").parquet(*paths)
    cols = [f.name for f in schema.fields] + ([PART] if with_date else [])
    return df.select(*cols)


def dates(spark: SparkSession, root: str) -> list[str]:
    """Dates present in the table, from its manifest (no data is read)."""
    return sorted(current_manifest(spark, root)[1])
