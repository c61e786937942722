"""Operators checked against brute-force Python over small made-up inputs."""

import datetime as dt
import math
import random

from parkpulse.operators import graph, observations, spatial, summaries
from parkpulse.schemas import RIDE_WAITS

T0 = dt.datetime(2026, 6, 1, 10, 0)


def _rows(spark, seed=3, rides=4, snaps=30):
    rng = random.Random(seed)
    out = []
    for s in range(snaps):
        ts = T0 + dt.timedelta(minutes=5 * s)
        for r in range(rides):
            is_open = rng.choice([True, True, False, None])
            wait = rng.choice([None, -5, 0, 5, 10, 20, 45, 60, 90])
            out.append((ts, 1, 100, "L", r, f"ride {r}", is_open, wait, None, None))
            if rng.random() < 0.2:  # a repeated report of the same ride
                out.append((ts, 1, None, "General", r, f"ride {r}", not is_open if is_open is not None else None, wait, None, None))
    return spark.createDataFrame(out, RIDE_WAITS)


def _state(group):
    known = [g for g in group if g is not None]
    return None if not known else any(known)


def test_status_changes_and_board(spark):
    df = _rows(spark)
    rows = df.collect()
    by_ride = {}
    for r in rows:
        by_ride.setdefault(r["ride_id"], {}).setdefault(r["timestamp"], []).append(r)
    expected_changes, expected_board = set(), {}
    for ride, snaps in by_ride.items():
        prev = None
        for ts in sorted(snaps):
            st = _state([x["is_open"] for x in snaps[ts]])
            if st is None:
                continue
            if prev is not None and prev != st:
                expected_changes.add((ride, ts, prev, st))
            prev = st
        last = max(snaps)
        waits = [x["wait_time"] for x in snaps[last] if x["wait_time"] is not None]
        expected_board[ride] = (last, _state([x["is_open"] for x in snaps[last]]), max(waits) if waits else None)
    obs = observations.observations(df)
    got = {(r["ride_id"], r["changed_at"], r["from_open"], r["to_open"]) for r in observations.status_changes(obs).collect()}
    assert got == expected_changes
    board = {r["ride_id"]: (r["timestamp"], r["is_open"], r["wait_time"]) for r in observations.current_board(df).collect()}
    assert board == expected_board


def test_rolling_average_brute_force(spark):
    df = _rows(spark, seed=5)
    obs = observations.observations(df).collect()
    got = {(r["ride_id"], r["timestamp"]): (r["rolling_avg"], r["samples"]) for r in observations.rolling_average(observations.observations(df)).collect()}
    for o in obs:
        window = [p["wait"] for p in obs if p["ride_id"] == o["ride_id"] and p["wait"] is not None
                  and o["timestamp"] - dt.timedelta(minutes=30) < p["timestamp"] <= o["timestamp"]]
        avg = sum(window) / len(window) if window else None
        ga, gs = got[(o["ride_id"], o["timestamp"])]
        assert gs == len(window)
        assert (ga is None and avg is None) or abs(ga - avg) < 1e-9


def test_downtime_brute_force(spark):
    df = _rows(spark, seed=9, rides=3, snaps=40)
    obs = sorted(observations.observations(df).collect(), key=lambda r: (r["ride_id"], r["timestamp"]))
    open_at = {}
    for o in obs:
        if o["state"]:
            open_at.setdefault(o["timestamp"], set()).add(o["ride_id"])
    expected = set()
    for ride in {o["ride_id"] for o in obs}:
        mine = [o for o in obs if o["ride_id"] == ride]
        i = 0
        while i < len(mine):
            down = (not mine[i]["state"]) and open_at.get(mine[i]["timestamp"])
            if down:
                j = i
                while j + 1 < len(mine) and (not mine[j + 1]["state"]) and open_at.get(mine[j + 1]["timestamp"]):
                    j += 1
                end = mine[j + 1]["timestamp"] if j + 1 < len(mine) else None
                expected.add((ride, mine[i]["timestamp"], end, j - i + 1))
                i = j + 1
            else:
                i += 1
    got = {(r["ride_id"], r["started_at"], r["ended_at"], r["observations"])
           for r in observations.downtime_intervals(observations.observations(df)).collect()}
    assert got == expected


def test_stratified_sample_exact_sizes(spark):
    rows = [(T0, p, None, "General", i, None, True, i % 50, None, None) for p, n in [(1, 250), (2, 40)] for i in range(n)]
    rows += [(T0, 3, None, "General", 7, None, True, 5, None, None)] * 1000  # one ride repeated in a single line
    df = spark.createDataFrame(rows, RIDE_WAITS)
    got = summaries.stratified_sample(df, per_group=100, seed=1)
    counts = {r["park_id"]: r["count"] for r in got.groupBy("park_id").count().collect()}
    assert counts == {1: 100, 2: 40, 3: 100}
    again = summaries.stratified_sample(df, per_group=100, seed=1)
    assert sorted(r["ride_id"] for r in got.collect()) == sorted(r["ride_id"] for r in again.collect())


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_park_brute_force(spark):
    rng = random.Random(4)
    pts = {i: (round(rng.uniform(-80, 80), 3), round(rng.uniform(-179, 179), 3)) for i in range(1, 60)}
    pts[60] = pts[5]  # two parks at one position
    pts[61] = (pts[7][0] + 0.001, pts[7][1])
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "park_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    got = {r["park_id"]: (r["nearest_park_id"], r["distance_km"]) for r in spatial.nearest(df).collect()}
    for k, v in pts.items():
        best = min(((0.0 if pts[o] == v else _haversine(v, pts[o]), o) for o in pts if o != k))
        assert got[k][0] == best[1], k
        assert abs(got[k][1] - best[0]) < 1e-6


def test_components_union_find(spark):
    edges = [(1, 10), (1, 11), (2, 11), (3, 12), (4, 13), (4, 12), (5, 14), (6, 15), (6, 16), (7, 16), (2, 17)]
    df = spark.createDataFrame(edges, "company_id BIGINT, park_id BIGINT")
    got = {r["park_id"]: (r["component_id"], r["companies"], r["parks"]) for r in graph.components(df).collect()}
    assert got[10] == (1, 2, 3) and got[17] == (1, 2, 3)
    assert got[12] == (3, 2, 2) and got[13] == (3, 2, 2)
    assert got[14] == (5, 1, 1)
    assert got[15] == (6, 2, 2) and got[16] == (6, 2, 2)
