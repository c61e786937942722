"""Plans of a day in a park: which ride to queue for at which hour."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAN = "park_id BIGINT, rides_planned INT, total_wait DOUBLE, plan ARRAY<STRUCT<local_hour: INT, ride_id: BIGINT, expected_wait: DOUBLE>>"


def best_hours(waits: np.ndarray) -> list[tuple[int, int]]:
    """Give each ride (column) an hour (row) of its own: (hour, ride) pairs by hour.

    As many rides as possible are placed and, among such plans, the sum of their
    waits is least.  NaN marks hours at which a ride can't be planned.

    Hours are taken one after the other; for every set of rides placed so far only
    the cheapest way is kept.  Work is hours * rides * 2**rides.
    """
    hours, rides = waits.shape
    sets = np.arange(1 << rides)
    cost = np.where(sets == 0, 0.0, np.inf)
    placed = np.full((hours, len(sets)), -1)
    for hour in range(hours):
        before = cost.copy()
        for ride in np.flatnonzero(~np.isnan(waits[hour])):
            having = sets[sets >> ride & 1 == 1]
            total = before[having ^ (1 << ride)] + waits[hour, ride]
            better = total < cost[having]
            cost[having[better]] = total[better]
            placed[hour, having[better]] = ride
    size = np.array([int(s).bit_count() for s in sets])
    chosen = min(np.flatnonzero(np.isfinite(cost)), key=lambda s: (-size[s], cost[s]))
    plan = []
    for hour in reversed(range(hours)):
        ride = placed[hour, chosen]
        if ride >= 0:
            plan.append((hour, int(ride)))
            chosen ^= 1 << ride
    return plan[::-1]


def _plan_park(rows: pd.DataFrame) -> pd.DataFrame:
    waits = rows.pivot(index="local_hour", columns="ride_id", values="expected_wait")
    plan = [(int(waits.index[h]), int(waits.columns[r]), float(waits.iat[h, r])) for h, r in best_hours(waits.to_numpy(dtype=float))]
    steps = [dict(zip(("local_hour", "ride_id", "expected_wait"), step, strict=True)) for step in plan]
    return pd.DataFrame({
        "park_id": [rows["park_id"].iat[0]], "rides_planned": [len(plan)], "total_wait": [sum(wait for _, _, wait in plan)], "plan": [steps]})


def visit_plans(local_rows: DataFrame, rides: int = 10) -> DataFrame:
    """The plan with the least total wait for each park's most popular rides.

    ``local_rows`` are those that count towards wait profiles, with their
    ``local_hour``.  Popular are the ``rides`` with the greatest mean wait (ties: the
    smaller id).  Profiles are made first, so a park's group holds one row per popular
    ride and hour.
    """
    profile = local_rows.groupBy("park_id", "ride_id", "local_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_time").alias("total"))
    means = profile.groupBy("park_id", "ride_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    rank = F.row_number().over(Window.partitionBy("park_id").orderBy(F.desc("mean"), "ride_id"))
    popular = means.withColumn("rank", rank).where(F.col("rank") <= rides).select("park_id", "ride_id")
    waits = profile.join(popular, ["park_id", "ride_id"]).select(
        "park_id", "ride_id", "local_hour", (F.col("total") / F.col("n")).alias("expected_wait"))
    return waits.groupBy("park_id").applyInPandas(_plan_park, PLAN)
