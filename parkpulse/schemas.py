"""Schemas of the landed, bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A landed line as kept by the landing log: one row per line of a landed file
# version, with the path's partition values as strings.
LANDED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("park_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCH_REQUESTS = T.StructType(
    [
        T.StructField("watch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("park_name", T.StringType()),
    ]
)

# Declared columns of the two bronze sources: data columns, then the five
# string partition columns of the landing path.
PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")
BRONZE_TABLES = {
    "queue_times": [("park_id", "BIGINT"), ("lands", "JSON"), ("rides", "JSON")],
    "parks_metadata": [("id", "BIGINT"), ("name", "STRING"), ("parks", "JSON")],
}

RIDE_WAITS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("park_id", T.LongType()),
        T.StructField("land_id", T.LongType()),
        T.StructField("land_name", T.StringType()),
        T.StructField("ride_id", T.LongType()),
        T.StructField("ride_name", T.StringType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("wait_time", T.LongType()),
        T.StructField("wait_time_category", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)
RIDE_WAITS_COLUMNS = [f.name for f in RIDE_WAITS.fields]

PARK_CATALOG = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("park_id", T.LongType()),
        T.StructField("park_name", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("has_coordinates", T.BooleanType()),
        T.StructField("has_timezone", T.BooleanType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
PARK_CATALOG_COLUMNS = [f.name for f in PARK_CATALOG.fields]

# Silver table names, as the warehouse knows them.
RIDE_WAITS_TABLE = "queue_times_cleaned"
PARK_CATALOG_TABLE = "parks_metadata_cleaned"
