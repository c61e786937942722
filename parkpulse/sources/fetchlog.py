"""The collector's attempt log: one row per HTTP attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
