"""Opening hours, reliability, spillover, plans and changes against plain Python; all input is made up."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from parkpulse.operators import changes, planning, upkeep
from parkpulse.plans.refresh import silver_ride_rows
from parkpulse.schemas import RIDE_WAITS_COLUMNS
from parkpulse.sources.landed import versions_as_of
from tests.conftest import landed_lines

OBSERVATIONS = "park_id long, ride_id long, timestamp timestamp, state boolean, wait long"


@pytest.fixture(scope="module")
def observed():
    """Snapshots of three parks over nine days, with rides missing from some."""
    draw = random.Random(11)
    rows = []
    for park, snap in itertools.product((1, 2, 3), range(120)):
        at = dt.datetime(2025, 3, 28, 20) + dt.timedelta(minutes=107 * snap)
        for ride in range(5):
            if draw.random() < 0.85:
                state = park != 3 and draw.random() < 0.6
                rows.append((park, ride, at, state, draw.choice([None, 0, 10, 45]) if state else None))
    return rows


def test_operating_hours_follow_the_local_day(spark, observed):
    zones = {1: "Europe/Paris", 3: "Asia/Tokyo"}
    days = defaultdict(list)
    for park, ride, at, state, _ in observed:
        if park in zones:
            days[park, at.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(zones[park])).date()].append((at, ride, state))
    expected = set()
    for key, seen in days.items():
        opened = {at for at, _, state in seen if state}
        expected.add((*key, len({at for at, _, _ in seen}), len(opened), min(opened, default=None), max(opened, default=None),
                      len({ride for _, ride, _ in seen}), len({ride for _, ride, state in seen if state})))
    found = upkeep.operating_hours(
        spark.createDataFrame(observed, OBSERVATIONS), spark.createDataFrame(list(zones.items()), "park_id long, timezone string"))
    assert found.columns == ["park_id", "local_date", "snapshots", "open_snapshots", "first_open", "last_open", "rides", "rides_opened"]
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_reliability_counts_only_operating_time(spark, observed):
    open_at = {(park, at) for park, _, at, state, _ in observed if state}
    rides = defaultdict(list)
    for park, ride, at, state, _ in sorted(observed, key=lambda r: r[2]):
        rides[park, ride].append((at, state, not state and (park, at) in open_at))
    expected = {}
    for key, seen in rides.items():
        down = sum(d for _, _, d in seen)
        operating = down + sum(s for _, s, _ in seen)
        lengths, runs, start = [], 0, None
        for at, _, is_down in seen:
            if is_down and start is None:
                start, runs = at, runs + 1
            elif not is_down and start is not None:
                lengths.append((at - start).total_seconds() / 60)
                start = None
        if operating:
            expected[key] = (operating, down, 1 - down / operating, runs, sum(lengths) / len(lengths) if lengths else None)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in upkeep.reliability(spark.createDataFrame(observed, OBSERVATIONS)).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)


def test_spillover_equals_a_walk_over_all_snapshots(spark, observed):
    at_once = defaultdict(dict)
    for park, ride, at, state, wait in observed:
        at_once[park, at][ride] = (state, wait)
    waits = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for (park, at), rides in at_once.items():
        for ride, other in itertools.permutations(rides, 2):
            if rides[other][1] is not None:
                waits[park, ride, other][at.hour][rides[ride][0]].append(rides[other][1])
    expected = {}
    for pair, hours in waits.items():
        both = [(down, up) for down, up in hours.values() if down and up]
        if both:
            samples = sum(len(down) for down, _ in both)
            expected[pair] = (samples, sum(sum(down) - len(down) * sum(up) / len(up) for down, up in both) / samples)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep.breakdown_spillover(spark.createDataFrame(observed, OBSERVATIONS)).collect()}
    assert len(expected) > 20 and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def _cheapest(waits):
    """Most rides placed and least total wait, over all assignments."""
    hours, rides = waits.shape
    best = (0, 0.0)
    for choice in itertools.product([None, *range(hours)], repeat=rides):
        used = [(h, r) for r, h in enumerate(choice) if h is not None]
        if len({h for h, _ in used}) == len(used) and not any(np.isnan(waits[u]) for u in used):
            best = min(best, (-len(used), sum(waits[u] for u in used)))
    return best


def test_best_hours_equal_trying_all_plans():
    draw = np.random.default_rng(4)
    for _ in range(60):
        waits = draw.integers(0, 30, size=draw.integers(1, 5, size=2)).astype(float)
        waits[draw.random(waits.shape) < 0.35] = np.nan
        plan = planning.best_hours(waits)
        assert len({h for h, _ in plan}) == len({r for _, r in plan}) == len(plan) and plan == sorted(plan)
        assert (-len(plan), sum(waits[step] for step in plan)) == _cheapest(waits)


def test_visit_plans_take_the_most_popular_rides(spark):
    rows = [(1, ride, hour, 10 * ride + hour) for ride in range(4) for hour in (9, 10)] + [(2, 7, 23, 5), (2, 7, 23, 10)]
    found = planning.visit_plans(spark.createDataFrame(rows, "park_id long, ride_id long, local_hour int, wait_time long"), rides=2)
    plans = {r["park_id"]: r for r in found.collect()}
    assert {step["ride_id"] for step in plans[1]["plan"]} == {2, 3}
    assert (plans[1]["rides_planned"], plans[1]["total_wait"]) == (2, 69.0)
    assert [tuple(step) for step in plans[2]["plan"]] == [(23, 7, 7.5)]


def test_changes_add_up_to_the_table_at_every_instant(spark):
    folder = "source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/park_{}.json"
    first = dt.datetime(2025, 3, 7, 4, 6)
    ride = '{{"id":{},"name":"R","is_open":true,"wait_time":{}}}'

    def line(*rides):
        return '{"park_id":1,"rides":[' + ",".join(ride.format(*r) for r in rides) + "]}"

    files = [
        (folder.format(1), [line((1, 5), (1, 5), (2, 10))], first),
        (folder.format(1), [line((1, 5), (2, 15), (3, 0))], first + dt.timedelta(minutes=1)),
        (folder.format(1), ["not json"], first + dt.timedelta(minutes=2)),
        (folder.format(1), [line((3, 0)), line((3, 0))], first + dt.timedelta(minutes=3)),
        (folder.format(2), [line((9, 5))], first + dt.timedelta(minutes=1)),
        (folder.format(2), [line((9, 5))], first + dt.timedelta(minutes=4)),
    ]
    lines = landed_lines(spark, files)
    feed = changes.ride_waits_changes(lines).collect()
    assert all(r["copies"] for r in feed) and first + dt.timedelta(minutes=4) not in {r["landed_at"] for r in feed}
    for instant in sorted({landed for _, _, landed in files}):
        stood = Counter()
        for r in feed:
            if r["landed_at"] <= instant:
                stood[tuple(r[c] for c in RIDE_WAITS_COLUMNS)] += r["copies"]
        table = silver_ride_rows(versions_as_of(lines, instant)).select(*RIDE_WAITS_COLUMNS).collect()
        assert {k: n for k, n in stood.items() if n} == Counter(tuple(r) for r in table)


def test_change_feed_shuffles_lines_and_not_their_rows(spark, capsys):
    path = "source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/park_1.json"
    lines = landed_lines(spark, [(path, ['{"park_id":1,"rides":[{"id":1}]}'], None)])
    changes.ride_waits_changes(lines).explain()
    shuffled = [step for step in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in step]
    assert shuffled and not any("ride_id" in step for step in shuffled)
