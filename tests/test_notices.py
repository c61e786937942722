"""Watch notices against a search of all snapshots.  Requests and files are made up."""

import datetime as dt
import json

import pytest

from parkpulse.schemas import WATCH_REQUESTS
from parkpulse.streaming import notices
from parkpulse.streaming.sources import landed_line_stream, watch_request_stream
from tests.conftest import landed_lines


def _at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def _file(park, at, states, landed_at=None):
    path = f"source=queue_times/year=2025/month=03/day={at.day:02d}/hour={at.hour:02d}/minute={at.minute:02d}/park_{park}.json"
    rides = [{"id": i, "is_open": state} for i, state in enumerate(states)]
    return path, [json.dumps({"park_id": park, "rides": rides})], landed_at or at + dt.timedelta(minutes=1)


FILES = [
    [_file(1, _at(7, 20), [True, True]), _file(1, _at(7, 23), [False, False]), _file(2, _at(7, 20), [False, None])],
    # The first opening on the 9th is withdrawn later; the park then opened at 10.
    [_file(1, _at(9, 9), [True, False]), _file(1, _at(9, 10), [True, True])],
    [_file(1, _at(9, 9), [False, False], _at(9, 11)), _file(1, _at(9, 12), [True, False])],
]
REQUESTS = [
    [(1, _at(7, 19), "One"), (2, _at(7, 20), "One"), (3, _at(7, 20, 1), "One"), (4, _at(7, 1), "Two")],
    [(3, _at(7, 20, 1), "One"), (5, _at(9, 10, 30), "One"), (6, _at(9, 13), "One"), (7, _at(7, 1), None), (8, _at(7, 1), "Nowhere")],
]
EXPECTED = {
    (1, 1, _at(7, 19), _at(7, 20), 2),
    (2, 1, _at(7, 20), _at(7, 20), 2),
    (3, 1, _at(7, 20, 1), _at(9, 10), 2),
    (5, 1, _at(9, 10, 30), _at(9, 12), 1),
}


@pytest.mark.parametrize("order", ["frffr", "rrfff"])
def test_notices_do_not_depend_on_which_stream_is_ahead(spark, tmp_path, order):
    files, requests = iter(FILES), iter(REQUESTS)
    warehouse, landing, asked = (str(tmp_path / name) for name in ("warehouse", "landing", "asked"))
    for source in order:
        if source == "f":
            landed_lines(spark, next(files)).write.mode("append").parquet(landing)
            query = notices.start_park_openings(landed_line_stream(spark, landing), warehouse, str(tmp_path / "files-progress"))
        else:
            spark.createDataFrame(next(requests), WATCH_REQUESTS).write.mode("append").parquet(asked)
            query = notices.start_watch_requests(watch_request_stream(spark, asked), warehouse, str(tmp_path / "asked-progress"))
        query.awaitTermination()
    index = spark.createDataFrame([("One", 1), ("Two", 2)], "park_name string, park_id long")
    found = [tuple(r) for r in notices.read_notices(spark, warehouse, index).collect()]
    assert len(found) == len(EXPECTED) and set(found) == EXPECTED
