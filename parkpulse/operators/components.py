"""Connected components of a large graph.

Every round links each node's larger neighbours to the smallest node it knows,
then its smaller neighbours likewise.  Paths shorten by a factor in each round,
so the number of rounds grows with the logarithm of the longest chain.  Rounds
go on until the links stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Input: two id columns, one row per link in either direction (nulls and
    links of a node to itself are left out; repeats do no harm).  Output:
    node, component (the smallest id that links reach from it), one row for
    each node that has a link."""
    a, b = edges.columns
    links = staged(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low"))).distinct(), "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("to"))
        raised = both.where(F.col("low") > F.col("node")).join(lowest, "node").select(
            F.col("low").alias("node"), F.col("to").alias("low")).distinct()
        lowest = raised.groupBy("node").agg(F.min("low").alias("to"))
        links = staged(
            raised.join(lowest, "node").where(F.col("low") != F.col("to")).select(
                F.col("low").alias("node"), F.col("to").alias("low"))
            .unionByName(lowest.withColumnRenamed("to", "low")).distinct(), "links")
        after = _state(links)
        if after == before:
            return links.withColumnRenamed("low", "component").unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = after


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
