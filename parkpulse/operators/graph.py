"""Connected groups of companies and parks linked by catalog listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkpulse.operators.components import connected_components
from parkpulse.session import ensure_checkpoint_dir


def _node(kind: int, column: str) -> Column:
    """Companies sort before parks, so a group's smallest node is a company."""
    return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("long").alias("id"))


def components(edges: DataFrame) -> DataFrame:
    """Input: company_id, park_id (one row per listing).  Output: park_id,
    component_id (smallest company id of its group), companies, parks."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("company_id").isNotNull() & F.col("park_id").isNotNull()).select(
        _node(0, "company_id").alias("company"), _node(1, "park_id").alias("park"))
    nodes = connected_components(links).select("node.kind", "node.id", F.col("component.id").alias("component_id"))
    sizes = nodes.groupBy("component_id").agg(
        F.count(F.when(F.col("kind") == 0, 1)).alias("companies"), F.count(F.when(F.col("kind") == 1, 1)).alias("parks"))
    return nodes.where("kind = 1").join(sizes, "component_id").select(
        F.col("id").alias("park_id"), "component_id", "companies", "parks")
