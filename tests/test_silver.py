import datetime as dt

from pyspark.sql import functions as F

from parkpulse.plans import refresh, tables
from parkpulse.schemas import PARK_CATALOG_COLUMNS, RIDE_WAITS_COLUMNS
from parkpulse.sources.landed import classify_wait_lines, scan_wait_lines
from tests.conftest import landed_lines
from tests.fixtures import CATALOG_LINES, CATALOG_PATH, WAIT_FILES

T5 = dt.datetime(2025, 3, 7, 4, 5)
T6 = dt.datetime(2025, 3, 7, 4, 6)
T8 = dt.datetime(2025, 3, 8, 0, 0)

EXPECTED_WAITS = sorted(
    [
        (T5, 10, None, "General", 1, "A", False, 0, "None", None),
        (T5, 10, 100, "North", 1, "A", True, 15, "Short", dt.datetime(2025, 3, 7, 4, 3, 7)),
        (T5, 10, 100, "North", 2, "B", True, 16, "Medium", dt.datetime(2025, 3, 7, 4, 3, 7)),
        (T5, 10, 102, None, 3, "C", True, 45, "Medium", None),
        (T6, 12, None, "General", 4, "D", False, 46, "Long", None),
        (T6, 12, None, "General", 5, None, None, -1, "Short", None),
        (T6, 12, None, "General", 6, "F", None, None, "Unknown", None),
        (T6, 12, None, "General", None, None, None, None, "Unknown", None),
        (T8, 13, 103, "General", 7, "G", None, 1, "Short", None),
        (T8, 13, 103, "General", 7, "G", None, 1, "Short", None),
    ],
    key=repr,
)


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_ride_rows_golden(spark):
    lines = landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES])
    got = refresh.silver_ride_rows(lines)
    assert got.columns[:10] == RIDE_WAITS_COLUMNS
    assert _rows(got, RIDE_WAITS_COLUMNS) == EXPECTED_WAITS


def test_ride_waits_table_round_trip(spark, warehouse):
    lines = landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES])
    written = refresh.refresh_ride_waits(lines, warehouse)
    assert written == 10
    table = refresh.read_ride_waits(spark, warehouse)
    assert _rows(table, RIDE_WAITS_COLUMNS) == EXPECTED_WAITS
    assert tables.dates(spark, refresh.waits_root(warehouse)) == ["2025-03-07", "2025-03-08"]


def test_failed_refresh_keeps_previous_table(spark, warehouse):
    lines = landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES])
    refresh.refresh_ride_waits(lines, warehouse)
    # A made-up bad value: a wait that is not a number.
    bad = landed_lines(
        spark,
        [("source=queue_times/year=2025/month=03/day=09/hour=00/minute=00/park_9.json",
          ['{"rides":[{"id":1,"wait_time":"soon"}],"park_id":9}'], None)],
    )
    try:
        refresh.refresh_ride_waits(bad, warehouse, strict=True)
        raise AssertionError("strict refresh should fail")
    except Exception as err:
        assert "wait_time" in str(err)
    assert refresh.read_ride_waits(spark, warehouse).count() == 10


def test_catalog_golden(spark, warehouse):
    lines = landed_lines(spark, [(CATALOG_PATH, CATALOG_LINES, None)])
    stamp = dt.datetime(2025, 3, 7, 5, 0)
    written = refresh.refresh_park_catalog(lines, warehouse, processed_at=stamp)
    assert written == 5
    got = refresh.read_park_catalog(spark, warehouse)
    cols = PARK_CATALOG_COLUMNS
    rows = _rows(got, cols)
    expected = sorted(
        [
            (1, "Alpha", 10, "Lac Doré", "Europe", "France", 49.5, 2.25, "Europe/Paris", T5, True, True, stamp),
            (1, "Alpha", 11, "Twin", "Asia", "Japan", 35.5, None, "", T5, False, True, stamp),
            (2, "Beta", 12, "Twin", None, None, 0.0, 0.0, None, T5, True, False, stamp),
            (2, "Beta", None, "No Id", None, None, None, None, None, T5, False, False, stamp),
            (4, None, 10, "Lac Doré", None, None, None, None, None, T5, False, False, stamp),
        ],
        key=repr,
    )
    assert rows == expected


def test_scan_classifies_versions(spark):
    path = "source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/park_10.json"
    early = dt.datetime(2025, 3, 7, 4, 5, 1)
    late = dt.datetime(2025, 3, 7, 4, 5, 9)
    lines = landed_lines(
        spark,
        [
            (path, ['{"park_id":10,"lands":[],"rides":[1,2]}'], early),
            (path, ['{"park_id":"10","lands":{},"rides":[]}', "[1]", "{oops"], late),
            ("source=queue_times/year=2025/month=03/day=07/hour=04/minute=60/park_1.json", ['{"park_id":1}'], late),
        ],
    )
    got = {r["line_id"]: r for r in scan_wait_lines(classify_wait_lines(lines)).collect()}
    assert (got[1]["visible"], got[1]["status"], got[1]["lands_count"], got[1]["root_rides_count"]) == (False, "ok", 0, 2)
    assert (got[2]["visible"], got[2]["park_id"], got[2]["lands_count"]) == (True, 10, None)
    assert got[3]["status"] == "not_object"
    assert got[4]["status"] == "malformed"
    assert got[5]["status"] == "bad_partition" and got[5]["snapshot_ts"] is None
    assert got[2]["snapshot_ts"] == T5


def test_names_that_open_like_json_stay_names(spark):
    # Made-up rides: text that looks like a list is a name, a list is none.
    line = '{"park_id":1,"lands":[{"id":"7","name":"{new}","rides":[{"id":1,"name":"[closed] A"},{"id":[2],"name":["B"]},3]},{"rides":4},5]}'
    lines = landed_lines(spark, [("source=queue_times/year=2025/month=03/day=07/hour=04/minute=05/a.json", [line], None)])
    columns = ["land_id", "land_name", "ride_id", "ride_name"]
    assert _rows(refresh.silver_ride_rows(lines), columns) == sorted(
        [(7, "{new}", 1, "[closed] A"), (7, "{new}", None, None), (7, "{new}", None, None)], key=repr)
