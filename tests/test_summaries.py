"""Reports over a handful of made-up rows, against results worked out by hand."""

import datetime as dt

import pytest

from parkpulse.operators import enrich, landing, summaries
from parkpulse.schemas import RIDE_WAITS
from tests.conftest import landed_lines


def _at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def _rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def waits(spark):
    def row(ts, park, land, ride, name, is_open, wait, category, updated=None):
        return ts, park, land, "North" if land else "General", ride, name, is_open, wait, category, updated

    return spark.createDataFrame(
        [
            row(_at(7, 10), 1, 5, 1, "Wave", True, 10, "Short", _at(7, 8, 59)),
            row(_at(7, 10), 1, None, 1, "Wave", True, 10, "Short", _at(7, 10, 6)),
            row(_at(7, 10), 1, 5, 2, "Loop", False, 90, "Long", _at(7, 9)),
            row(_at(7, 11), 1, 5, 1, "wave", True, 50, "Long"),
            row(_at(7, 11), 1, 5, 2, None, True, -1, "Short"),
            row(_at(7, 10), 2, None, 1, "Drop", True, 50, "Long"),
            row(_at(7, 10), 2, None, 1, "Drop", True, 50, "Long"),
            row(_at(8, 10), 2, None, None, "Drop", True, 30, "Medium"),
            row(_at(8, 10), None, None, 1, "Lost", True, 99, "Long"),
        ],
        RIDE_WAITS,
    )


def test_repeats_and_stale_rows(waits):
    assert sorted(r["copies"] for r in summaries.dedup_observations(waits).collect()) == [1] * 7 + [2]
    found = _rows(summaries.duplicate_elements(waits), "park_id", "ride_id", "occurrences", "root_rows", "land_rows", "lands")
    assert found == [(1, 1, 2, 1, 1, 1), (2, 1, 2, 2, 0, 0)]
    assert _rows(summaries.stale_updates(waits), "ride_id", "lag_minutes", "kind") == [(1, -6.0, "future"), (1, 61.0, "stale")]


def test_daily_reports(waits):
    day = summaries.park_daily_summary(waits)
    columns = ["park_id", "snapshots", "ride_rows", "distinct_rides", "open_rows", "avg_wait", "max_wait", "long_rows"]
    assert _rows(day, *columns) == [(1, 2, 5, 2, 4, 70 / 3, 50, 2), (2, 1, 1, 0, 1, 30.0, 30, 0), (2, 1, 2, 1, 2, 50.0, 50, 2)]
    d7, d8 = dt.date(2025, 3, 7), dt.date(2025, 3, 8)
    assert _rows(summaries.daily_rank(day), "day", "park_id", "wait_rank") == [(d7, 1, 2), (d7, 2, 1), (d8, 2, 1)]
    assert _rows(summaries.category_share(waits), "park_id", "day", "wait_time_category", "share") == [
        (1, d7, "Long", 0.4), (1, d7, "Short", 0.6), (2, d7, "Long", 1.0), (2, d8, "Medium", 1.0)]
    assert _rows(summaries.top_waits(waits, 2), "day", "wait_rank", "park_id", "ride_id", "max_wait") == [(d7, 1, 1, 1, 50), (d7, 2, 2, 1, 50)]
    assert _rows(summaries.distinct_rides_per_day(waits), "day", "park_id", "distinct_rides") == [(d7, 1, 2), (d7, 2, 1), (d7, None, 3)]


def test_reports_for_lands_and_rides(waits):
    assert _rows(summaries.land_summary(waits), "park_id", "land_id", "row_count", "distinct_rides", "avg_wait") == [
        (1, 5, 4, 2, 30.0), (1, None, 1, 1, 10.0), (2, None, 3, 1, 130 / 3)]
    assert _rows(summaries.canonical_names(waits), "park_id", "ride_id", "name", "variants") == [(1, 1, "Wave", 2), (1, 2, "Loop", 1), (2, 1, "Drop", 1)]
    assert _rows(summaries.wait_quantiles(waits), "park_id", "ride_id", "n", "p50", "p99") == [(1, 1, 3, 10, 50), (2, 1, 2, 50, 50)]


def test_catalog_attributes_as_of_each_snapshot(spark, waits):
    parks = spark.createDataFrame(
        [
            (1, _at(7, 9), "Old", "Europe", "France", "Europe/Paris", "a", 0, 0, "eu"),
            (1, _at(7, 11), "New", "Europe", "France", "Europe/Paris", "b", 0, 0, "eu"),
            (1, _at(7, 11), "Second entry", "Asia", "Japan", "Asia/Tokyo", "b", 0, 1, "eu"),
            (2, _at(8, 9), "Two", "Asia", "Japan", "Nowhere/Town", "c", 0, 0, "as"),
        ],
        "park_id long, loaded_at timestamp, park_name string, continent string, country string, timezone string,"
        " file_path string, line_no int, park_pos int, region string",
    )
    joined = enrich.with_park_attributes(waits, parks).cache()
    assert joined.count() == waits.count()
    assert _rows(joined.select("park_id", "timestamp", "park_name").distinct(), "park_id", "timestamp", "park_name") == [
        (1, _at(7, 10), "Old"), (1, _at(7, 11), "New"), (2, _at(7, 10), None), (2, _at(8, 10), "Two"), (None, _at(8, 10), None)]
    rollup = _rows(enrich.continent_rollup(joined).where("rollup_level < 2"), "rollup_level", "continent", "row_count", "avg_wait")
    assert rollup == [(0, None, 7, 299 / 7), (1, "Asia", 1, 30.0), (1, "Europe", 3, 70 / 3), (1, None, 3, 199 / 3)]
    cube = _rows(enrich.category_cube(joined).where("is_category_total"), "continent", "is_continent_total", "row_count")
    assert cube == [("Asia", False, 1), ("Europe", False, 5), (None, False, 3), (None, True, 9)]

    local = enrich.local_hour_rows(waits, enrich.park_zones(parks.where("park_name != 'Second entry'")))
    assert _rows(enrich.hourly_profile(local), "park_id", "ride_id", "local_hour", "observations", "avg_wait") == [(1, 1, 11, 2, 10.0), (1, 1, 12, 1, 50.0)]
    assert _rows(enrich.peak_hours(local), "park_id", "peak_hour", "avg_wait") == [(1, 12, 50.0)]


def test_inventory_of_landed_files(spark):
    def path(hour, park, minute="05"):
        return f"source=queue_times/year=2025/month=03/day=07/hour={hour}/minute={minute}/park_{park}.json"

    lines = landed_lines(spark, [
        (path("04", 1), ["{}", "{}"], _at(7, 4, 6)), (path("04", 1), ["{}"], _at(7, 4, 11)),
        (path("06", 1), ["{}"], _at(7, 6, 5)), (path("04", 2, "xx"), ["{}"], _at(7, 4, 6))])
    versions = _rows(landing.file_versions(lines), "file_path", "versions", "current_landed_at", "current_lines")
    assert versions == [(path("04", 1), 2, _at(7, 4, 11), 1), (path("04", 2, "xx"), 1, _at(7, 4, 6), 1), (path("06", 1), 1, _at(7, 6, 5), 1)]
    assert _rows(landing.late_versions(lines), "landed_at", "delay_seconds", "lines") == [(_at(7, 4, 11), 360.0, 1)]
    assert _rows(landing.partition_inventory(lines), "hour", "minute", "files", "versions", "lines", "visible_lines", "valid") == [
        ("04", "05", 1, 2, 3, 1, True), ("04", "xx", 1, 1, 1, 1, False), ("06", "05", 1, 1, 1, 1, True)]
    files = landing.waits_files(lines)
    assert _rows(landing.snapshot_completeness(files), "park_id", "snapshots", "missing") == [(1, 0, 12), (1, 1, 11), (1, 1, 11)]
    listed = spark.createDataFrame([("eu", 2), ("eu", 3)], "region string, park_id long")
    assert _rows(landing.orphan_parks(files, listed), "park_id", "files") == [(1, 2)]
    assert _rows(landing.parks_without_waits(listed, lines), "region", "park_id") == [("eu", 3)]
