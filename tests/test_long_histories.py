"""What a task does stays bounded, and what is shuffled small, as the history grows."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parkpulse.operators import upkeep
from parkpulse.plans import incremental, refresh
from parkpulse.plans import jobs as batch
from parkpulse.sources import landed
from parkpulse.streaming import jobs as live
from tests.conftest import landed_lines
from tests.fixtures import WAIT_FILES


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def stored(spark, tmp_path):
    """Forty made-up files of one line each."""
    path = "source=queue_times/year=2025/month=03/day=07/hour=04/minute={:02d}/park_1.json"
    files = [(path.format(n), ['{"park_id":1,"rides":[{"id":2,"is_open":true,"wait_time":5}]}'], None) for n in range(40)]
    landed_lines(spark, files).coalesce(1).write.parquet(f"{tmp_path}/wait_files.parquet")
    return str(tmp_path)


def test_lines_are_parsed_in_more_parts_when_there_are_more(spark, stored, monkeypatch):
    monkeypatch.setattr(landed, "LINES_PER_PART", 1)
    lines = batch.wait_lines(spark, stored)
    dealt = re.findall(r"partitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", _plan(landed.with_versions(lines)))
    assert dealt == ["40"]
    placed = refresh.placed_wait_lines(landed.with_versions(lines, spread=False))
    assert re.findall(r"partitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", _plan(placed)) == ["40"]


def test_reconciling_shuffles_no_names_and_tells_nulls_apart(spark):
    lines = landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES])
    rows = refresh.silver_ride_rows(lines)
    assert not re.search(r"hashpartitioning\([^)]*ride_name", _plan(incremental.reconcile(rows, rows)))
    # Made-up rows: the same text stands for the land in one and for the ride in the other.
    one = rows.limit(1).withColumns({"land_name": F.lit("X"), "ride_name": F.lit(None).cast("string")})
    other = one.withColumns({"land_name": F.lit(None).cast("string"), "ride_name": F.lit("X")})
    assert [tuple(r)[1:] for r in incremental.reconcile(one, other).collect()] == [(1, 1, 1, 1)]


def test_observed_rides_leave_names_in_the_lines(spark, stored):
    board = batch.current_wait_board(spark, stored)
    assert "last_updated" not in _plan(board) and board.first()["wait_time"] == 5


def test_live_rows_are_written_where_they_are_parsed(spark, stored, warehouse, monkeypatch):
    plans, write = [], live.tables.overwrite_dates
    monkeypatch.setattr(live.tables, "overwrite_dates", lambda df, *args: plans.append(_plan(df)) or write(df, *args))
    live._observe(batch.wait_lines(spark, stored), warehouse)
    assert len(plans) == 1 and "max(wait_time" not in plans[0]


def test_pairs_of_rides_are_counted_together(monkeypatch):
    rows = pd.DataFrame({"timestamp": [1, 1, 1, 2, 2, 2], "ride_id": [5, 6, 7] * 2, "state": [False, True, True, True, True, False],
                         "wait": [None, 10, 20, 5, 30, None]})
    together = list(upkeep._pair_waits((1, 4, 0), iter([rows])))
    assert len(together) == 1 and len(together[0]) == 6
    monkeypatch.setattr(upkeep, "PAIRS_AT_ONCE", 1)
    apart = list(upkeep._pair_waits((1, 4, 0), iter([rows])))
    assert len(apart) == 3
    pd.testing.assert_frame_equal(pd.concat(apart, ignore_index=True), together[0])
