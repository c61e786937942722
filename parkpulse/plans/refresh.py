"""Full refresh of the two silver tables from the landing log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkpulse.operators.flatten import catalog_parks, checked_ride_rows, ride_rows
from parkpulse.operators.validation import catalog_offences, found_offences, require_clean
from parkpulse.plans import tables
from parkpulse.schemas import (
    PARK_CATALOG,
    PARK_CATALOG_COLUMNS,
    PARK_CATALOG_TABLE,
    RIDE_WAITS,
    RIDE_WAITS_COLUMNS,
    RIDE_WAITS_TABLE,
)
from parkpulse.sources.landed import classify_catalog_lines, line_parts, usable, with_versions

# Stored beside the logical columns: the landed file each row came from, so
# that later merges can replace a re-landed file's rows as a whole.
STORED_RIDE_WAITS = T.StructType(list(RIDE_WAITS.fields) + [T.StructField("file_path", T.StringType())])
STORED_PARK_CATALOG = T.StructType(
    list(PARK_CATALOG.fields)
    + [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("park_pos", T.IntegerType()),
    ]
)
# Clustering keys of the stored tables (fine grained: no single value is hot).
RIDE_WAITS_CLUSTER = ("timestamp", "park_id", "ride_id")
PARK_CATALOG_CLUSTER = ("date", "company_id", "park_id")


def table_root(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/silver/{name}"


def waits_root(warehouse: str) -> str:
    return table_root(warehouse, RIDE_WAITS_TABLE)


def catalog_root(warehouse: str) -> str:
    return table_root(warehouse, PARK_CATALOG_TABLE)


def silver_ride_rows(lines: DataFrame) -> DataFrame:
    """Silver ride rows (with ``file_path``) of the current landed waits lines."""
    return ride_rows(usable(with_versions(lines)))


def placed_wait_lines(versioned: DataFrame) -> DataFrame:
    """Waits lines in ranges of snapshot time and file, not parsed yet.

    The rows of such lines can be written as a clustered table without moving them:
    lines are fewer and smaller than their rows, and ranges are found before parsing.
    A range holds a bounded number of lines, however long the history is.
    """
    return versioned.repartitionByRange(line_parts(versioned), "snapshot_ts", "file_path")


def silver_park_rows(lines: DataFrame, processed_at=None) -> DataFrame:
    """Silver park rows (with document position) of the current catalog lines."""
    return catalog_parks(usable(classify_catalog_lines(lines)), processed_at)


def quarantine(offences: DataFrame, warehouse: str, source: str) -> str:
    """Keep rejected visible lines (field 'line' or 'partition', with the line
    or the folder values) and uncastable values for inspection; returns the folder."""
    run = uuid.uuid4().hex[:12]
    path = f"{warehouse.rstrip('/')}/quarantine/{source}/run={run}"
    offences.write.mode("errorifexists").parquet(path)
    return path


def refresh_ride_waits(lines: DataFrame, warehouse: str, strict: bool = False, keep_rejects: bool = True) -> int:
    """Rebuild the ride-waits table from ``lines``; returns the rows written.

    Strict mode fails (before the table changes) when a value does not
    parse or cast.  The previous table stays readable on any failure.
    """
    current = placed_wait_lines(with_versions(lines, spread=False).where("visible"))
    root, stored = waits_root(warehouse), STORED_RIDE_WAITS.fieldNames()
    if not (strict or keep_rejects):
        return tables.replace(ride_rows(current).select(*stored), root, F.to_date("timestamp"), RIDE_WAITS_CLUSTER, placed=True)

    def inspect(written: DataFrame) -> None:
        offences = found_offences(written)
        if strict:
            require_clean(offences, "ride waits")
        if keep_rejects:
            quarantine(offences, warehouse, "queue_times")

    # Lines are parsed and written once: offences lie beside the rows, and those of
    # lines themselves have no date, so that readers of the table don't see them.
    checked = checked_ride_rows(current).where("not of_line OR offences IS NOT NULL")
    return tables.replace(
        checked.select(*stored, "line_id", "offences", "of_line"), root, F.when(~F.col("of_line"), F.to_date("timestamp")),
        RIDE_WAITS_CLUSTER, placed=True, inspect=inspect)


def refresh_park_catalog(
    lines: DataFrame, warehouse: str, processed_at=None, strict: bool = False, keep_rejects: bool = True
) -> int:
    """Rebuild the park-catalog table, rows ordered by company and park within each date."""
    classified = classify_catalog_lines(lines)
    offences = catalog_offences(classified)
    if strict:
        require_clean(offences, "park catalog")
    if keep_rejects:
        quarantine(offences, warehouse, "parks_metadata")
    rows = catalog_parks(usable(classified), processed_at).select(*STORED_PARK_CATALOG.fieldNames())
    return tables.replace(
        rows.withColumn("date", F.to_date("loaded_at")),
        catalog_root(warehouse),
        F.col("date"),
        PARK_CATALOG_CLUSTER,
    )


def refresh_silver(
    wait_lines: DataFrame, catalog_lines: DataFrame, warehouse: str, strict: bool = False, processed_at=None
) -> DataFrame:
    """Rebuild the ride-waits table, then the park-catalog table.

    A failure of the first skips the second and is raised; both previous
    tables stay readable.  Returns one row per table with the rows written.
    """
    spark = wait_lines.sparkSession
    waits = refresh_ride_waits(wait_lines, warehouse, strict=strict)
    parks = refresh_park_catalog(catalog_lines, warehouse, processed_at=processed_at, strict=strict)
    return spark.createDataFrame(
        [(RIDE_WAITS_TABLE, waits), (PARK_CATALOG_TABLE, parks)], "table_name STRING, row_count BIGINT"
    )


def read_ride_waits(spark: SparkSession, warehouse: str, stored: bool = False) -> DataFrame:
    df = tables.read(spark, waits_root(warehouse), STORED_RIDE_WAITS)
    return df if stored else df.select(*RIDE_WAITS_COLUMNS)


def read_park_catalog(spark: SparkSession, warehouse: str, stored: bool = False) -> DataFrame:
    df = tables.read(spark, catalog_root(warehouse), STORED_PARK_CATALOG)
    return df if stored else df.select(*PARK_CATALOG_COLUMNS)
