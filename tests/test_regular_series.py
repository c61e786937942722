import datetime as dt
import random

from parkpulse.operators.observations import regular_series

TICK = dt.timedelta(minutes=5)


def _floor(instant):
    return instant - dt.timedelta(minutes=instant.minute % 5, seconds=instant.second, microseconds=instant.microsecond)


def test_series_equals_looking_up_every_tick(spark):
    draw = random.Random(2)
    start, rows = dt.datetime(2025, 3, 7, 23, 41), []
    for ride in range(12):
        at = start
        for _ in range(draw.randrange(1, 25)):
            at += draw.choice([dt.timedelta(minutes=1), TICK, dt.timedelta(minutes=37), dt.timedelta(hours=24), dt.timedelta(hours=24, minutes=4),
                               dt.timedelta(hours=23, minutes=55), dt.timedelta(days=3)])
            rows.append((1, ride, at, draw.random() < 0.7, draw.choice([None, 5, 60])))
    expected = set()
    for ride in range(12):
        own = [r for r in rows if r[1] == ride]
        tick = _floor(own[0][2])
        while tick <= _floor(own[-1][2]):
            latest = max((r for r in own if r[2] < tick + TICK), key=lambda r: r[2])
            if tick + TICK - latest[2] <= dt.timedelta(hours=24):
                expected.add((1, ride, tick, *latest[2:], latest[2] < tick))
            tick += TICK
    found = regular_series(spark.createDataFrame(rows, "park_id long, ride_id long, timestamp timestamp, state boolean, wait long")).select(
        "park_id", "ride_id", "tick", "observed_at", "is_open", "wait", "carried").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
