"""How parks and rides are run: opening hours, reliability, effects of breakdowns.

All three start from observations (one row per ride and snapshot with a known
state; see :mod:`parkpulse.operators.observations`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.operators.observations import RIDE, downtime_intervals


def operating_hours(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """First and last moment of each park's local day at which a ride was open.

    ``zones`` gives a ``timezone`` per park; parks without one are left out.  A day
    on which no ride opened has NULL for both moments.  After midnight a new day
    begins, even for a park that is still open.
    """
    day = ["park_id", "local_date"]
    local = F.to_date(F.from_utc_timestamp("timestamp", F.col("timezone"))).alias("local_date")
    states = obs.join(zones, "park_id").select(*day[:1], local, "timestamp", "ride_id", "state")
    by_snapshot = states.groupBy(*day, "timestamp").agg(F.bool_or("state").alias("open"))
    opened = F.when(F.col("open"), F.col("timestamp"))
    snapshots = by_snapshot.groupBy(*day).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count(opened).alias("open_snapshots"),
        F.min(opened).alias("first_open"), F.max(opened).alias("last_open"))
    by_ride = states.groupBy(*day, "ride_id").agg(F.bool_or("state").alias("opened"))
    rides = by_ride.groupBy(*day).agg(F.count(F.lit(1)).alias("rides"), F.count_if("opened").alias("rides_opened"))
    return snapshots.join(rides, day)


def reliability(obs: DataFrame) -> DataFrame:
    """Share of its park's operating time in which each ride was available.

    A ride operates when it is open, or closed while another ride of the park is
    open (down).  ``mean_minutes`` is the mean length of the downtimes that ended.
    Rides that never operated give no row.
    """
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6
    outages = downtime_intervals(obs).groupBy(*RIDE).agg(
        F.sum("observations").alias("down"), F.count(F.lit(1)).alias("downtimes"), F.avg(minutes).alias("mean_minutes"))
    opened = obs.groupBy(*RIDE).agg(F.count_if("state").alias("opened"))
    down = F.coalesce("down", F.lit(0))
    counted = opened.join(outages, RIDE, "left").withColumn("operating", F.col("opened") + down).where("operating > 0")
    return counted.select(
        *RIDE, "operating", down.alias("down"), (1 - down / F.col("operating")).alias("availability"),
        F.coalesce("downtimes", F.lit(0)).alias("downtimes"), "mean_minutes")


PAIRS_AT_ONCE = 200_000
"""Pairs of rides that are compared in one step."""

PAIR_WAITS = "park_id BIGINT, ride_id BIGINT, other_ride_id BIGINT, hour INT, down BIGINT, down_wait DOUBLE, up BIGINT, up_wait DOUBLE"


def _pair_waits(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each two rides of a park: in how many snapshots the second had a wait
    while the first was closed or open, and the sums of these waits."""
    park, hour, _ = key
    rows = pd.concat(list(frames), ignore_index=True)
    snaps, at = np.unique(rows["timestamp"], return_inverse=True)
    rides, ride = np.unique(rows["ride_id"], return_inverse=True)
    closed, opened, known, wait = np.zeros((4, len(snaps), len(rides)))
    state = rows["state"].to_numpy(dtype=bool)
    closed[at, ride], opened[at, ride] = ~state, state
    known[at, ride], wait[at, ride] = rows["wait"].notna(), rows["wait"].fillna(0)
    # Some rides at a time, so that memory doesn't grow with the pairs of a large park.
    step = max(1, PAIRS_AT_ONCE // len(rides))
    for first in range(0, len(rides), step):
        some = slice(first, first + step)
        down, up = closed[:, some].T @ known, opened[:, some].T @ known
        i, other = np.nonzero(down + up)
        apart = i + first != other
        i, other = i[apart], other[apart]
        if len(i):
            yield pd.DataFrame({
                "park_id": park, "ride_id": rides[i + first], "other_ride_id": rides[other], "hour": hour,
                "down": down[i, other].astype(np.int64), "down_wait": (closed[:, some].T @ wait)[i, other],
                "up": up[i, other].astype(np.int64), "up_wait": (opened[:, some].T @ wait)[i, other]})


def breakdown_spillover(obs: DataFrame) -> DataFrame:
    """How much longer guests wait at a park's other rides while one is down.

    Waits while ``ride_id`` is down are compared with those while it is open, hour
    of the day by hour (UTC), each weighted by its snapshots with the ride down.
    Pairs without an hour that has both give no row.

    A ride reports waits only while it is open, so wherever the other ride has one,
    a closed ride is down.  Pairs are counted for a week of one hour of the day at a
    time: a group stays small however long the history is, and what is shuffled next
    is one row per pair and week instead of one per pair and snapshot.
    """
    week = F.floor(F.unix_seconds("timestamp") / (7 * 86400))
    weekly = obs.select(*RIDE, "timestamp", "state", "wait", F.hour("timestamp").alias("hour"), week.alias("week"))
    pairs = weekly.groupBy("park_id", "hour", "week").applyInPandas(_pair_waits, PAIR_WAITS)
    pair = [*RIDE, "other_ride_id"]
    hours = pairs.groupBy(*pair, "hour").agg(*[F.sum(name).alias(name) for name in ("down", "down_wait", "up", "up_wait")])
    longer = F.col("down_wait") - F.col("down") * F.col("up_wait") / F.col("up")
    return hours.where("down > 0 AND up > 0").groupBy(*pair).agg(
        F.sum("down").alias("samples"), (F.sum(longer) / F.sum("down")).alias("extra_wait"))
