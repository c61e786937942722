"""Per-ride observations over time: state, changes, downtime, smoothing, board.

An observation is one (park, ride, snapshot time).  Its state is true when
any of its rows reports the ride open, false when all non-NULL reports are
closed, and the observation is skipped when every report is NULL.  Windows
are keyed by (park, ride): a ride's history is one small row per snapshot,
so a park with many rides never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.waits import wait_category

RIDE = ["park_id", "ride_id"]


def keyed_rides(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("park_id").isNotNull() & F.col("ride_id").isNotNull())


def observations(rows: DataFrame) -> DataFrame:
    """One row per (park, ride, timestamp) with a known state, and its wait:
    the greatest non-negative wait among rows reporting the ride open."""
    counted = F.when(F.col("is_open") & (F.col("wait_time") >= 0), F.col("wait_time"))
    obs = keyed_rides(rows).groupBy(*RIDE, "timestamp").agg(
        F.bool_or("is_open").alias("state"), F.max(counted).alias("wait")
    )
    return obs.where(F.col("state").isNotNull())


def _latest(rows: DataFrame, *per: Column) -> DataFrame:
    """What the rows at a ride's greatest timestamp say, for each value of ``per``.

    Time and value are packed into one number, so that the greatest number has the
    greatest value at the greatest time.  Spark then keeps a few numbers per ride in
    memory; it would sort all rows to compare structs.
    """
    micros = F.unix_micros("timestamp")
    state = F.when(F.col("is_open"), 2).when(~F.col("is_open"), 1).otherwise(0)
    wait = F.coalesce(F.col("wait_time").cast("decimal(20,0)"), F.lit(str(-(2**63) - 1)).cast("decimal(20,0)"))
    at_wait = micros.cast("decimal(17,0)") * F.lit(str(2**64)).cast("decimal(20,0)") + wait
    latest = keyed_rides(rows).groupBy(*RIDE, *per).agg(
        F.max("timestamp").alias("timestamp"), F.max(micros * 4 + state).alias("s"), F.max_by("wait_time", at_wait).alias("wait_time"))
    last_state = F.pmod("s", F.lit(4))
    return latest.select(*RIDE, "timestamp", F.when(last_state > 0, last_state == 2).alias("is_open"), "wait_time")


def current_board(rows: DataFrame) -> DataFrame:
    """Latest status and wait of every ride (rows at its greatest timestamp)."""
    return _latest(rows).withColumn("wait_time_category", wait_category(F.col("wait_time")))


def last_of_day(rows: DataFrame) -> DataFrame:
    """Each ride's last observation of every day; the board of these rows is the
    board of all rows."""
    return _latest(rows, F.to_date("timestamp"))


def turns_of_day(obs: DataFrame) -> DataFrame:
    """Each day's first observation of a ride and those that differ from the one
    before; the status changes of these rows are those of all observations."""
    day = Window.partitionBy(*RIDE, F.to_date("timestamp")).orderBy("timestamp")
    marked = obs.select(*RIDE, "timestamp", "state", F.lag("state").over(day).alias("prev"))
    return marked.where(F.col("prev").isNull() | (F.col("prev") != F.col("state"))).drop("prev")


def status_changes(obs: DataFrame) -> DataFrame:
    """Each observation whose state differs from the ride's previous one."""
    prev = F.lag("state").over(Window.partitionBy(*RIDE).orderBy("timestamp"))
    return (
        obs.select(*RIDE, "timestamp", "state", prev.alias("prev"))
        .where(F.col("prev").isNotNull() & (F.col("prev") != F.col("state")))
        .select(*RIDE, F.col("timestamp").alias("changed_at"), F.col("prev").alias("from_open"), F.col("state").alias("to_open"))
    )


def downtime_intervals(obs: DataFrame) -> DataFrame:
    """Runs of closed observations while another ride of the park is open."""
    open_rides = obs.groupBy("park_id", "timestamp").agg(F.count(F.when(F.col("state"), 1)).alias("open_rides"))
    marked = obs.join(open_rides, ["park_id", "timestamp"]).withColumn(
        "down", (~F.col("state")) & (F.col("open_rides") >= 1)
    )
    ride_w = Window.partitionBy(*RIDE).orderBy("timestamp")
    marked = marked.select(
        *RIDE, "timestamp", "down",
        F.lead("timestamp").over(ride_w).alias("next_ts"),
        F.row_number().over(ride_w).alias("i"),
    )
    # Gaps and islands: within a run of down observations i - j is constant.
    downs = marked.where("down").withColumn(
        "island", F.col("i") - F.row_number().over(Window.partitionBy(*RIDE).orderBy("timestamp"))
    )
    return downs.groupBy(*RIDE, "island").agg(
        F.min("timestamp").alias("started_at"),
        F.max_by("next_ts", "timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("observations"),
    ).drop("island")


def rolling_average(obs: DataFrame, minutes: int = 30) -> DataFrame:
    """Mean of the ride's non-NULL waits over (t - minutes, t] at each observation."""
    micros = F.unix_micros("timestamp")
    span = Window.partitionBy(*RIDE).orderBy(micros).rangeBetween(-(minutes * 60 * 1_000_000 - 1), 0)
    return obs.select(
        *RIDE, "timestamp", "wait",
        F.avg("wait").over(span).alias("rolling_avg"),
        F.count("wait").over(span).alias("samples"),
    )


def wait_anomalies(obs: DataFrame, min_obs: int = 10, threshold: float = 3.0) -> DataFrame:
    """Waits more than ``threshold`` sample deviations from the ride's mean at that UTC hour."""
    waits = obs.where(F.col("wait").isNotNull()).withColumn("hour", F.hour("timestamp"))
    stats = waits.groupBy(*RIDE, "hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("wait").alias("mean"), F.stddev_samp("wait").alias("stddev")
    ).where((F.col("n") >= min_obs) & (F.col("stddev") > 0))
    z = (F.col("wait") - F.col("mean")) / F.col("stddev")
    return (
        waits.join(stats, [*RIDE, "hour"])
        .select(*RIDE, "timestamp", "wait", "mean", "stddev", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def _tick(instant: Column, minutes: int) -> Column:
    """The last whole multiple of ``minutes`` at or before an instant."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60 * minutes)))


def regular_series(obs: DataFrame, minutes: int = 5, carry_hours: int = 24) -> DataFrame:
    """An even series per ride: what was last observed at the end of every tick.

    Ticks lie ``minutes`` apart, from the ride's first observation to its last.  An
    observation holds until the next one, for ``carry_hours`` at most; ticks
    without one in reach give no row.  ``carried`` marks values from before their
    tick.  Each observation is expanded to the ticks that it covers, so the only
    shuffle is that of the window over a ride.
    """
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    later = F.lead("timestamp").over(Window.partitionBy(*RIDE).orderBy("timestamp"))
    held = obs.select(
        *RIDE, F.col("timestamp").alias("observed_at"), F.col("state").alias("is_open"), "wait",
        _tick(F.col("timestamp"), minutes).alias("first"), _tick(later, minutes).alias("until"))
    reach = _tick(F.col("observed_at") + F.expr(f"INTERVAL {carry_hours} HOURS") - step, minutes)
    last = F.when(F.col("until").isNull(), F.col("first")).otherwise(F.least(F.col("until") - step, reach))
    # Of several observations in one tick the latest holds.
    held = held.where(F.col("until").isNull() | (F.col("until") > F.col("first")))
    return held.select(*RIDE, F.explode(F.sequence("first", last, step)).alias("tick"), "observed_at", "is_open", "wait").withColumn(
        "carried", F.col("observed_at") < F.col("tick"))
