"""Learning jobs over ride observations: wait forecast, closure risk, park clusters.

The forecast and the closure model are fitted tables (grouped statistics),
trained with aggregations that scale with the data and stored as the fitted
model; the clustering uses Spark ML's k-means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RIDE = ["park_id", "ride_id"]
TEST_SPAN = dt.timedelta(hours=24)


def split_last_day(df: DataFrame, ts: str = "timestamp"):
    """(train, test): test holds rows in the last 24 hours before the greatest time."""
    newest = df.agg(F.max(ts)).first()[0]
    if newest is None:
        return df, df
    edge = F.lit(newest - TEST_SPAN).cast("timestamp")
    return df.where(F.col(ts) <= edge), df.where(F.col(ts) > edge)


# ---- wait forecast ---------------------------------------------------------------

BUCKET_MINUTES = 5
BUCKETS = 24 * 60 // BUCKET_MINUTES
SMOOTH_SIGMA = 3.0  # kernel width in buckets (15 minutes)
GRID = 5.0  # waits are reported on a five-minute grid


def _bucket(ts):
    return ((F.hour(ts) * 60 + F.minute(ts)) / BUCKET_MINUTES).cast("int")


def fit_wait_forecast(train: DataFrame, sigma: float = SMOOTH_SIGMA) -> tuple[DataFrame, DataFrame]:
    """Fit a park's daily wait curve and each ride's level on it.

    The curve is the park's mean wait per five-minute bucket of the day,
    smoothed with a Gaussian kernel over neighbouring buckets (all rides
    together, so it is far less noisy than any one ride).  A ride's level is
    the ratio of its waits to the curve at the moments it was observed.
    Returns (curve: park_id, bucket, shape; levels: park_id, ride_id, ratio, mean).
    """
    x = train.select(*RIDE, "wait", _bucket(F.col("timestamp")).alias("bucket"))
    cells = x.groupBy("park_id", "bucket").agg(F.sum("wait").alias("s"), F.count(F.lit(1)).alias("c"))
    reach = int(3 * sigma)
    kernel = F.explode(
        F.array(*[
            F.struct(F.lit(o).alias("o"), F.lit(math.exp(-0.5 * (o / sigma) ** 2)).alias("w"))
            for o in range(-reach, reach + 1)
        ])
    )
    spread = cells.select("park_id", "bucket", "s", "c", kernel.alias("k")).select(
        "park_id",
        F.pmod(F.col("bucket") + F.col("k.o"), F.lit(BUCKETS)).alias("bucket"),
        (F.col("s") * F.col("k.w")).alias("s"),
        (F.col("c") * F.col("k.w")).alias("c"),
    )
    curve = spread.groupBy("park_id", "bucket").agg((F.sum("s") / F.sum("c")).alias("shape"))
    levels = x.join(curve, ["park_id", "bucket"]).groupBy(*RIDE).agg(
        (F.sum("wait") / F.sum("shape")).alias("ratio"), F.avg("wait").alias("mean")
    )
    return curve, levels


def predict_wait(curve: DataFrame, levels: DataFrame, rows: DataFrame) -> DataFrame:
    """Forecast: the park's curve at the row's time of day times the ride's level,
    on the five-minute grid; the ride's mean without a curve, 0 for unseen rides."""
    x = rows.select(*RIDE, "timestamp", _bucket(F.col("timestamp")).alias("bucket"))
    x = x.join(curve, ["park_id", "bucket"], "left").join(levels, RIDE, "left")
    raw = F.coalesce(F.col("shape") * F.col("ratio"), F.col("mean"), F.lit(0.0))
    snapped = F.round(raw / GRID) * GRID
    return x.select(*RIDE, "timestamp", F.greatest(snapped, F.lit(0.0)).cast("double").alias("predicted_wait"))


def hour_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The reference forecast: the ride's training mean at the same UTC hour,
    else its overall mean, else 0."""
    hourly = train.groupBy(*RIDE, F.hour("timestamp").alias("hour")).agg(F.avg("wait").alias("mh"))
    overall = train.groupBy(*RIDE).agg(F.avg("wait").alias("mr"))
    t = test.withColumn("hour", F.hour("timestamp"))
    return t.join(hourly, RIDE + ["hour"], "left").join(overall, RIDE, "left").select(
        *RIDE, "timestamp", "wait", F.coalesce("mh", "mr", F.lit(0.0)).alias("baseline")
    )


# ---- closure risk ----------------------------------------------------------------


def closure_pairs(obs: DataFrame) -> DataFrame:
    """(current, next observation) pairs of a ride where the current state is
    open; label: the next state is closed."""
    nxt = F.lead("state").over(Window.partitionBy(*RIDE).orderBy("timestamp"))
    pairs = obs.select(*RIDE, "timestamp", "state", nxt.alias("next_state"))
    return pairs.where(F.col("state") & F.col("next_state").isNotNull()).select(
        *RIDE, "timestamp", (~F.col("next_state")).alias("label")
    )


CLOSURE_LEVELS = [("ride_hour", RIDE + ["hour"]), ("park_hour", ["park_id", "hour"]), ("hour", ["hour"]), ("all", [])]


def fit_closure(train: DataFrame, prior: float = 20.0) -> DataFrame:
    """Closure counts per level (ride and UTC hour, park and hour, hour, overall)."""
    x = train.select(*RIDE, F.hour("timestamp").alias("hour"), F.col("label").cast("int").alias("y"))
    parts = []
    for level, keys in CLOSURE_LEVELS:
        g = x.groupBy(*keys) if keys else x.groupBy()
        stats = g.agg(F.sum("y").cast("double").alias("k"), F.count(F.lit(1)).cast("double").alias("n"))
        cols = [F.col(k) if k in keys else F.lit(None).cast("int" if k == "hour" else "bigint").alias(k)
                for k in ("park_id", "ride_id", "hour")]
        parts.append(stats.select(F.lit(level).alias("level"), *cols, "k", "n"))
    model = parts[0]
    for p in parts[1:]:
        model = model.unionByName(p)
    return model


def predict_closure(model: DataFrame, pairs: DataFrame, prior: float = 20.0) -> DataFrame:
    """Probability of closing: rates shrunk from specific to general levels
    (each level's rate is pulled towards the next coarser one with ``prior``
    pseudo-observations)."""
    x = pairs.select(*RIDE, "timestamp", F.hour("timestamp").alias("hour"))
    overall = model.where(F.col("level") == "all").select("k", "n").first()
    for level, keys in CLOSURE_LEVELS:
        if keys:
            m = model.where(F.col("level") == level).select(*keys, F.col("k").alias(f"k_{level}"), F.col("n").alias(f"n_{level}"))
            x = x.join(m, keys, "left")
        else:
            x = x.withColumn(f"k_{level}", F.lit(overall["k"] if overall else None).cast("double"))
            x = x.withColumn(f"n_{level}", F.lit(overall["n"] if overall else None).cast("double"))
    p = F.coalesce(F.col("k_all") / F.col("n_all"), F.lit(0.5))
    for level, _ in reversed(CLOSURE_LEVELS[:-1]):
        k, n = F.coalesce(F.col(f"k_{level}"), F.lit(0.0)), F.coalesce(F.col(f"n_{level}"), F.lit(0.0))
        p = (k + F.lit(prior) * p) / (n + F.lit(prior))
    eps = 1e-4
    return x.select(*RIDE, "timestamp", F.least(F.lit(1 - eps), F.greatest(F.lit(eps), p)).alias("probability"))


# ---- park clusters ---------------------------------------------------------------


def profile_vectors(local_rows: DataFrame) -> DataFrame:
    """Per park, 24 values: mean wait per local hour over all its rides' rows (0 when none)."""
    per_hour = local_rows.groupBy("park_id", "local_hour").agg(F.avg("wait_time").alias("w"))
    wide = per_hour.groupBy("park_id").pivot("local_hour", list(range(24))).agg(F.first("w")).fillna(0.0)
    cols = [str(h) for h in range(24)]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(wide).select("park_id", "features")


def cluster_parks(vectors: DataFrame, max_k: int = 4, seed: int = 11) -> tuple[DataFrame, object]:
    """k-means with k = min(max_k, parks), iterated to convergence (no centre
    moves).  Returns (park_id, cluster, distance) and the fitted model."""
    n = vectors.count()
    if n == 0:
        return vectors.sparkSession.createDataFrame([], "park_id BIGINT, cluster INT, distance DOUBLE"), None
    k = min(max_k, n)
    if k < 2:
        return vectors.select("park_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")), None
    rounds = 100
    while True:
        model = KMeans(k=k, seed=seed, maxIter=rounds, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vectors)
        if model.summary.numIter < rounds:
            break
        rounds *= 4
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(vectors).select("park_id", F.col("cluster").cast("int"), vector_to_array("features").alias("v"))
    centre_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("v"), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select("park_id", "cluster", dist.alias("distance")), model
