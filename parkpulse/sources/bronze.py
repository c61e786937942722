"""The bronze layer: landed newline-delimited JSON files and their tables.

Files live under ``<root>/source=<source>/year=YYYY/month=MM/day=DD/hour=HH/
minute=mm/<name>.json``.  Landing a file path again replaces it (last write
wins), so a plain read of the folder sees only current versions.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse import fs
from parkpulse.schemas import BRONZE_TABLES, PARTITION_COLUMNS
from parkpulse.session import work_root
from parkpulse.sources.landed import landed_months, read_landed_folders

LANDED = "file_path STRING, lines BIGINT, bytes BIGINT"
# Columns of both landed sources read as one table.
SOURCE_ROWS = ["source", *PARTITION_COLUMNS, "id", "name", "lands", "rides", "parks", "corrupt"]


def _write_files(root: str):
    """Rows sorted by (file_path, line_no) to one file per path.  A file stays
    open across batches until the path changes."""

    def write(batches):
        import pyarrow.fs as pafs

        # Arrow knows Hadoop's names of the S3 client by the plain scheme.
        filesystem, base = pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", root))
        path, stream, lines, size = None, None, 0, 0
        try:
            for pdf in batches:
                done = []
                for new, group in pdf.groupby("file_path", sort=False):
                    if new != path:
                        if stream is not None:
                            stream.close()
                            done.append((path, lines, size))
                        target = f"{base.rstrip('/')}/{new}"
                        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                        path, stream, lines, size = new, filesystem.open_output_stream(target), 0, 0
                    data = "".join(line + "\n" for line in group["line"]).encode("utf-8")
                    stream.write(data)
                    lines, size = lines + len(group), size + len(data)
                yield pd.DataFrame(done, columns=["file_path", "lines", "bytes"])
            if stream is not None:
                stream.close()
                stream = None
                yield pd.DataFrame([(path, lines, size)], columns=["file_path", "lines", "bytes"])
        finally:
            if stream is not None:
                stream.close()

    return write


def land_ndjson(lines: DataFrame, root: str) -> DataFrame:
    """Write landing rows (``file_path, line_no, line``) as one newline-delimited
    JSON file per path under ``root``; returns one row per file written.

    Rows are hash-partitioned by path so each file is written whole by one task;
    a failed write fails the job.  The caller acts on the returned frame (for
    instance ``count()``) to run the write.
    """
    grouped = lines.select("file_path", "line_no", "line").repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    return grouped.mapInPandas(_write_files(root.rstrip("/")), LANDED)


def _ddl(table: str) -> tuple[str, str]:
    data = ", ".join(f"{name} {'VARIANT' if kind == 'JSON' else kind}" for name, kind in BRONZE_TABLES[table])
    parts = ", ".join(f"{p} STRING" for p in PARTITION_COLUMNS)
    return f"{data}, {parts}", ", ".join(PARTITION_COLUMNS)


def _declared_elsewhere(spark: SparkSession, table: str, location: str) -> bool:
    """Whether the table exists over another folder.  A table that owns its data
    is not ours to replace and fails the call."""
    if not spark.catalog.tableExists(table):
        return False
    said = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    said_at, wanted = (re.sub(r"^file:/+", "/", p).rstrip("/") for p in (said.get("Location", ""), location))
    if said_at == wanted:
        return False
    if said.get("Type") != "EXTERNAL":
        raise ValueError(f"{table} exists and is no table over landed files")
    return True


def register_bronze_tables(spark: SparkSession, root: str, database: str = "raw") -> DataFrame:
    """Declare both bronze sources as tables over their landed folders.

    Creates the namespace if missing, declares each table (data columns, then
    the five string partition columns), and discovers newly landed partitions.
    Re-running is harmless and moves no data; another ``root`` replaces the
    declaration, not the files.  Returns the schema as the catalog holds it,
    one row per column.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name in BRONZE_TABLES:
        columns, parts = _ddl(name)
        table, location = f"{database}.{name}", f"{root.rstrip('/')}/source={name}"
        if _declared_elsewhere(spark, table, location):
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING json PARTITIONED BY ({parts}) LOCATION '{location}'")
        spark.sql(f"MSCK REPAIR TABLE {table}")
        for position, column in enumerate(spark.catalog.listColumns(table), start=1):
            kind = column.dataType.upper().replace("VARIANT", "JSON")
            rows.append((name, position, column.name, kind, column.isPartition))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING, is_partition BOOLEAN"
    )


def _source_rows(spark: SparkSession, root: str, source: str, month: str) -> DataFrame:
    """One month of a landed source with the columns of ``SOURCE_ROWS``."""
    found = read_landed_folders(spark, root, source, month).withColumn("source", F.lit(source)).withColumnRenamed("park_id", "id")
    missing = {name: F.lit(None).cast("string") for name in ("name", "lands", "rides", "parks") if name not in found.columns}
    return found.withColumns(missing).select(*SOURCE_ROWS)


def read_sources(spark: SparkSession, root: str, rejects: str) -> DataFrame:
    """Both landed sources as one table, a row for each line that is a JSON object.

    ``id`` is a waits line's park or a catalog line's own id.  Other lines are
    written to the new folder ``rejects``, with the source and folder they lie in.

    Spark's driver lists all files that it reads at once, and a collector lands new
    ones every few minutes.  So one month is read after the other.
    """
    path = f"{work_root(spark, 'landed_rows')}/table"
    schema = ", ".join(f"{name} {'BIGINT' if name == 'id' else 'STRING'}" for name in SOURCE_ROWS)
    spark.createDataFrame([], schema).write.parquet(path)
    for source in BRONZE_TABLES:
        for month in landed_months(spark, root, source):
            _source_rows(spark, root, source, month).write.mode("append").parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    rows.where(F.col("corrupt").isNotNull()).select("source", *PARTITION_COLUMNS, "corrupt").write.parquet(rejects)
    return rows.where(F.col("corrupt").isNull()).drop("corrupt")


def compact(lines: DataFrame, root: str) -> str:
    """Rewrite the current versions of landed lines as a few large Parquet files
    per minute folder, keeping each line's file path and position as columns.

    The new files go to a fresh folder; only when all are written is a pointer
    to it published (create-only), so readers switch in one step.  Rows are
    range-partitioned on (minute folder, file path, line), so a minute folder
    spans as many files as its size needs and no folder is forced into one task.
    Returns the published folder.
    """
    from parkpulse.operators.landing import current_lines

    spark = lines.sparkSession
    folder = f"{root.rstrip('/')}/data/batch={uuid.uuid4().hex}"
    keep = current_lines(lines).select(
        F.regexp_extract("file_path", r"source=([^/]*)", 1).alias("source"),
        *PARTITION_COLUMNS, "file_path", "line_no", "landed_at", "line",
    )
    order = ["source", *PARTITION_COLUMNS, "file_path", "line_no"]
    try:
        keep.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(
            "source", *PARTITION_COLUMNS
        ).parquet(folder)
    except Exception:
        fs.delete_own(spark, folder)
        raise
    versions = [n for n in fs.list_names(spark, f"{root.rstrip('/')}/_pointer") if n.isdigit()]
    nxt = (max(int(v) for v in versions) + 1) if versions else 1
    fs.write_new_text(spark, f"{root.rstrip('/')}/_pointer/{nxt:020d}", folder)
    return folder


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """What a reader of the compacted store sees (the newest published folder)."""
    versions = [n for n in fs.list_names(spark, f"{root.rstrip('/')}/_pointer") if n.isdigit()]
    folder = fs.read_text(spark, f"{root.rstrip('/')}/_pointer/{max(versions)}")
    schema = (
        "file_path STRING, line_no INT, landed_at TIMESTAMP, line STRING, source STRING, "
        + ", ".join(f"{p} STRING" for p in PARTITION_COLUMNS)
    )
    return spark.read.schema(schema).parquet(folder)
