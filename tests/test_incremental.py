import datetime as dt

from parkpulse.plans import incremental, refresh, tables
from parkpulse.schemas import RIDE_WAITS_COLUMNS
from tests.conftest import landed_lines
from tests.fixtures import WAIT_FILES

L0 = dt.datetime(2025, 3, 7, 4, 5, 30)


def _files(spark, picks, landed=None):
    chosen = [(p, ls, landed) for p, ls in WAIT_FILES if any(p.endswith(k) for k in picks)]
    return landed_lines(spark, chosen)


def _multiset(df):
    return sorted((tuple(r[c] for c in RIDE_WAITS_COLUMNS) for r in df.collect()), key=repr)


def test_incremental_matches_full(spark, warehouse):
    first = _files(spark, ["minute=05/park_10.json", "minute=05/park_11.json"], L0)
    incremental.refresh_waits_incremental(first, warehouse)
    assert refresh.read_ride_waits(spark, warehouse).count() == 4
    assert incremental.wait_watermark(spark, warehouse) == dt.datetime(2025, 3, 7, 4, 5)
    everything = first.unionByName(_files(spark, ["park_12.json", "park_13.json"], L0 + dt.timedelta(days=1)))
    incremental.refresh_waits_incremental(everything, warehouse)
    full = refresh.silver_ride_rows(everything)
    assert _multiset(refresh.read_ride_waits(spark, warehouse)) == _multiset(full)
    # A second run with no new lines changes nothing.
    incremental.refresh_waits_incremental(everything, warehouse)
    assert _multiset(refresh.read_ride_waits(spark, warehouse)) == _multiset(full)


def test_late_file_needs_lookback(spark, warehouse, tmp_path):
    base = _files(spark, ["park_11.json", "park_12.json"], L0)
    late = _files(spark, ["minute=05/park_10.json"], L0 + dt.timedelta(minutes=3))
    for lookback, expect in [(dt.timedelta(0), 4), (dt.timedelta(minutes=5), 8)]:
        wh = str(tmp_path / f"wh{lookback.seconds}")
        incremental.refresh_waits_incremental(base, wh)
        incremental.refresh_waits_incremental(base.unionByName(late), wh, lookback=lookback)
        assert refresh.read_ride_waits(spark, wh).count() == expect


def test_relanded_file_replaces_rows_and_backfill(spark, warehouse):
    lines = _files(spark, ["park_10.json", "park_11.json", "park_12.json", "park_13.json"], L0)
    refresh.refresh_ride_waits(lines, warehouse)
    assert refresh.read_ride_waits(spark, warehouse).count() == 10
    path = [p for p, _ in WAIT_FILES if p.endswith("park_13.json")][0]
    # Made-up new version of a file: one ride instead of two.
    again = landed_lines(spark, [(path, ['{"lands":[{"id":103,"name":"General","rides":[{"id":7,"name":"G","wait_time":1}]}],"park_id":13}'], L0 + dt.timedelta(days=2))])
    incremental.refresh_waits_incremental(lines.unionByName(again), warehouse)
    assert refresh.read_ride_waits(spark, warehouse).count() == 9
    # Backfill both dates from the current lines: equals a full refresh.
    current = lines.unionByName(again)
    incremental.backfill_waits(current, warehouse, dt.date(2025, 3, 7), dt.date(2025, 3, 9))
    assert _multiset(refresh.read_ride_waits(spark, warehouse)) == _multiset(refresh.silver_ride_rows(current))
    assert tables.dates(spark, refresh.waits_root(warehouse)) == ["2025-03-07", "2025-03-08"]


def test_reconcile_counts_differences(spark):
    full = refresh.silver_ride_rows(_files(spark, ["park_10.json", "park_13.json"], L0))
    part = refresh.silver_ride_rows(_files(spark, ["park_10.json"], L0))
    rows = {str(r["day"]): (r["full_rows"], r["incremental_rows"], r["missing_rows"], r["extra_rows"])
            for r in incremental.reconcile(full, part).collect()}
    assert rows == {"2025-03-07": (4, 4, 0, 0), "2025-03-08": (2, 0, 2, 0)}


def test_scan_finds_files_without_parsing_lines(spark):
    scanned = incremental.incremental_scan(_files(spark, ["park_10.json"], L0), None)
    assert "parseJson" not in scanned._jdf.queryExecution().optimizedPlan().toString()
