"""Nearest other park by great-circle distance, without comparing all pairs.

Parks at the same position are grouped first (they are 0 km apart).  Distinct
positions are mapped to unit vectors and bucketed on a 3-D grid; each position
is compared only with positions in the neighbouring cells.  The chord length
grows with the great-circle distance, so a best match closer than the
searched block's inner radius is exact.  Positions not yet settled are
searched again on a grid twice as coarse, until every one is settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.geo import EARTH_RADIUS_KM, haversine_km

START_CELL = 0.01  # chord length of a cell edge on the first pass (about 64 km)


def _unit(lat, lon):
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def nearest(parks: DataFrame, start_cell: float = START_CELL) -> DataFrame:
    """Input: park_id, latitude, longitude (one row per park).  Output: park_id,
    nearest_park_id, distance_km for every park that has another park."""
    spots = parks.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list("park_id")).alias("ids"))
    # Parks sharing a position: the smallest other id, at 0 km.
    shared = spots.where(F.size("ids") >= 2).select(F.posexplode("ids").alias("i", "park_id"), "ids").select(
        "park_id",
        F.when(F.col("i") == 0, F.col("ids")[1]).otherwise(F.col("ids")[0]).alias("nearest_park_id"),
        F.lit(0.0).alias("distance_km"),
    )
    x, y, z = _unit(F.col("latitude"), F.col("longitude"))
    pos = spots.select(
        F.col("ids")[0].alias("rep"), "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z")
    ).checkpoint()
    offsets = F.explode(
        F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in NEIGHBOURS])
    )
    pending = pos
    settled = []
    cell = start_cell
    while True:
        def cells(df, c=cell):
            return df.select("*", *[F.floor(F.col(a) / c).cast("long").alias(f"c{a}") for a in ("x", "y", "z")])

        probes = cells(pending).select(
            F.col("rep").alias("q"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"),
            "cx", "cy", "cz", offsets.alias("o"),
        ).select(
            "q", "qlat", "qlon",
            (F.col("cx") + F.col("o.dx")).alias("cx"),
            (F.col("cy") + F.col("o.dy")).alias("cy"),
            (F.col("cz") + F.col("o.dz")).alias("cz"),
        )
        cand = probes.join(cells(pos), ["cx", "cy", "cz"]).where(F.col("rep") != F.col("q"))
        cand = cand.select("q", "rep", haversine_km(F.col("qlat"), F.col("qlon"), F.col("latitude"), F.col("longitude")).alias("km"))
        best = cand.groupBy("q").agg(F.min_by(F.struct("km", "rep"), F.struct("km", "rep")).alias("b"))
        # Exact when the best chord is shorter than one cell: anything outside
        # the searched 3x3x3 block is at least one cell away.
        chord = 2 * F.sin(F.col("b.km") / (2 * EARTH_RADIUS_KM))
        done = best.where(chord < F.lit(cell)).select(
            F.col("q").alias("rep"), F.col("b.rep").alias("nearest_park_id"), F.col("b.km").alias("distance_km")
        ).checkpoint()
        settled.append(done)
        pending = pending.join(done.select("rep"), "rep", "left_anti").checkpoint()
        if cell > 4 or pending.isEmpty():
            break
        cell *= 2
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    single = spots.where(F.size("ids") == 1).select(F.col("ids")[0].alias("park_id"))
    return shared.unionByName(
        single.join(result.withColumnRenamed("rep", "park_id"), "park_id").select("park_id", "nearest_park_id", "distance_km")
    )
