"""Streaming readers of landed lines and attempt-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkpulse.schemas import FETCH_LOG, LANDED_LINES, WATCH_REQUESTS


def landed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing-log rows arriving as Parquet files in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(LANDED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def attempt_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt-log rows arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(FETCH_LOG).parquet(folder)


def watch_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to watch a park arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(WATCH_REQUESTS).parquet(folder)
