"""Live tables against the batch jobs when files are landed again.  All files are made up."""

import datetime as dt
import json

import pytest

from parkpulse.operators.observations import current_board, observations, status_changes
from parkpulse.plans.refresh import silver_ride_rows
from parkpulse.streaming import jobs, windows
from parkpulse.streaming.sources import landed_line_stream
from tests.conftest import landed_lines


def _file(day, hour, minute, rides, landed_at, name="park_1"):
    path = f"source=queue_times/year=2025/month=03/day={day:02d}/hour={hour:02d}/minute={minute:02d}/{name}.json"
    rides = [{"id": i, "is_open": is_open, "wait_time": wait} for i, is_open, wait in rides]
    return path, [json.dumps({"park_id": 1, "rides": rides})], landed_at


def _at(day, hour, minute):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.fixture()
def feed(spark, tmp_path):
    """Land batch after batch and run a job over each; returns all landed lines."""

    def run(start, batches, warehouse):
        for batch in batches:
            landed_lines(spark, batch).write.mode("append").parquet(str(tmp_path / "landing"))
            start(landed_line_stream(spark, str(tmp_path / "landing")), warehouse, str(tmp_path / "progress")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "landing"))

    return run


BATCHES = [
    [_file(7, 23, 50, [(1, True, 5), (2, True, 9)], _at(7, 23, 51)), _file(7, 23, 55, [(1, False, 0), (2, None, 3)], _at(7, 23, 56))],
    [_file(8, 0, 5, [(1, True, 20), (2, False, 0)], _at(8, 0, 6)), _file(8, 0, 5, [(2, True, 30)], _at(8, 0, 6), "park_1_again")],
    # Landed again without ride 1, and a late file between two known ones.
    [_file(8, 0, 5, [(2, False, 0)], _at(8, 0, 20)), _file(8, 0, 0, [(2, False, 0)], _at(8, 0, 21), "late")],
]


@pytest.mark.parametrize(
    ("start", "read", "expected"),
    [
        (jobs.start_wait_board, jobs.read_board, current_board),
        (jobs.start_closure_alerts, jobs.read_alerts, lambda rows: status_changes(observations(rows))),
    ],
)
def test_live_tables_follow_files_landed_again(spark, warehouse, feed, start, read, expected):
    lines = feed(start, BATCHES, warehouse)
    live, batch = read(spark, warehouse), expected(silver_ride_rows(lines))
    assert live.columns == batch.columns
    assert sorted(map(tuple, live.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr) != []


@pytest.mark.parametrize("order", ["together", "in turn", "newest first"])
def test_windows_keep_the_last_version_in_time(spark, warehouse, tmp_path, feed, order):
    versions = [
        _file(7, 4, 5, [(1, True, 10), (2, True, 20)], _at(7, 4, 6)),
        _file(7, 4, 5, [(1, True, 40)], _at(7, 4, 45)),  # just in time for the window from 4:00
        _file(7, 4, 5, [], _at(7, 4, 46)),  # too late: neither adds rows nor takes any away
        _file(7, 4, 10, [(1, True, 10), (3, False, 90), (4, True, -1), (5, True, None)], _at(7, 4, 30)),
        _file(7, 4, 15, [(1, False, 0)], _at(7, 4, 31)),
    ]
    batches = {"together": [versions], "in turn": [[v] for v in versions], "newest first": [[v] for v in versions[::-1]]}[order]

    def start(stream, *folders):
        return windows.start_windowed_waits(stream, *folders, disorder=dt.timedelta(hours=1))

    feed(start, batches, warehouse)
    assert windows.read_windowed_waits(spark, warehouse).count() == 0  # something could still arrive
    for day in (8, 9):
        windows.land_end_marker(spark, str(tmp_path / "landing"), _at(day, 0, 0))
        feed(start, [[_file(10, 0, 0, [], _at(day, 0, 1), "later")]], warehouse)
        found = windows.read_windowed_waits(spark, warehouse).collect()
        assert [tuple(r) for r in found] == [(1, _at(7, 4, 0), 2, 25.0)]
