"""What each landed file version changes in the ride-waits table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.operators.flatten import ride_rows
from parkpulse.schemas import RIDE_WAITS_COLUMNS
from parkpulse.session import small_side
from parkpulse.sources.landed import with_versions

VERSION = ["file_path", "landed_at"]


def ride_waits_changes(lines: DataFrame) -> DataFrame:
    """Rows that each file version adds to the ride-waits table or withdraws from it.

    A version replaces the file's version before it.  ``copies`` is by how many the
    number of equal rows changes; rows that stay as they were are left out.  Summed
    over all versions landed by some instant, the copies give the table as it stood.

    Every row counts for its own version and against the next one of its file, so
    one aggregation compares all versions, those without rows included.  Lines are
    dealt out by file before they are taken apart: they are far smaller than their
    rows, which then stay where they are.
    """
    later = F.lead("landed_at").over(Window.partitionBy("file_path").orderBy("landed_at"))
    replaced = lines.select(*VERSION).distinct().withColumn("replaced_at", later).where("replaced_at IS NOT NULL")
    rows = ride_rows(with_versions(lines.repartition("file_path"))).join(small_side(replaced, "replaced_versions", 150), VERSION, "left")
    change = F.struct(F.col("landed_at").alias("at"), F.lit(1).alias("copies"))
    undone = F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("copies"))
    both = F.when(F.col("replaced_at").isNull(), F.array(change)).otherwise(F.array(change, undone))
    signed = rows.select("file_path", *RIDE_WAITS_COLUMNS, F.explode(both).alias("c")).select(
        "file_path", F.col("c.at").alias("landed_at"), *RIDE_WAITS_COLUMNS, "c.copies")
    return signed.groupBy(*VERSION, *RIDE_WAITS_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")
