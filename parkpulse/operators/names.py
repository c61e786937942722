"""Park names that were probably meant, for names that exact lookup can't find."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDITS = 2
PREFIX = 16
"""Characters of a name whose deletion variants are formed.  Longer names need no
more: if two names differ by ``EDITS`` edits, their beginnings of any one length
have a variant in common."""


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names in composed Unicode and lower case, with single spaces between words."""
    return names.str.normalize("NFC").str.lower().str.split().str.join(" ")


def deletion_variants(text: Column, edits: int = EDITS, prefix: int = PREFIX) -> Column:
    """The first ``prefix`` characters of a text, with up to ``edits`` of them deleted
    in every way.  Texts within ``edits`` insertions, deletions and replacements
    of each other share one."""

    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.lit(prefix))))

    variants = level = F.array(F.substring(text, 1, prefix))
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        variants = F.concat(variants, level)
    return F.array_distinct(variants)


def suggest_names(requests: DataFrame, index: DataFrame) -> DataFrame:
    """The known park name closest to each requested name that isn't known.

    Input: ``requests`` (watch_id, park_name) and ``index`` (park_name, park_id).
    Output: park_name as typed, suggestion, park_id, distance (edits between the
    two names in folded form, at most ``EDITS``) and requests (distinct watch_id).
    Of known names at the same distance the smallest counts; names without one in
    reach give no row.

    Names meet on shared deletion variants, so that no two are compared which
    don't have one.
    """
    asked = requests.where(F.col("park_name").isNotNull()).groupBy("park_name").agg(F.countDistinct("watch_id").alias("requests"))
    unknown = asked.join(index, "park_name", "left_anti").withColumn("typed", folded("park_name"))
    known = index.select(F.col("park_name").alias("suggestion"), "park_id", folded("park_name").alias("name"))

    def keyed(names: DataFrame, column: str) -> DataFrame:
        return names.select(column).distinct().select(column, F.explode(deletion_variants(F.col(column))).alias("variant"))

    pairs = keyed(unknown, "typed").join(keyed(known, "name"), "variant").select("typed", "name").distinct()
    distance = F.levenshtein("typed", "name", EDITS)
    near = pairs.withColumn("distance", distance).where(F.col("distance") >= 0)
    best = near.join(known, "name").groupBy("typed").agg(
        F.min(F.struct("distance", "suggestion", "park_id")).alias("best"))
    return unknown.join(best, "typed").select("park_name", "best.suggestion", "best.park_id", "best.distance", "requests")
