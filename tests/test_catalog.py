import datetime as dt



from parkpulse.operators import catalog as cat
from parkpulse.operators.flatten import catalog_parks
from parkpulse.sources.landed import classify_catalog_lines, usable
from tests.conftest import landed_lines
from tests.fixtures import CATALOG_LINES, CATALOG_PATH

LATER = CATALOG_PATH.replace("minute=05", "minute=10")


def _classified(spark, files):
    return classify_catalog_lines(landed_lines(spark, files))


def test_discovered_ids_and_counts(spark):
    c = _classified(spark, [(CATALOG_PATH, CATALOG_LINES, None)])
    ids = [r["park_id"] for r in cat.landed_ids(c).orderBy("seq").collect()]
    assert ids == [10, 11, 12, 13, 10]
    counts = cat.park_counts(c).collect()
    assert [(r["discovered_ids"], r["nested_parks"]) for r in counts] == [(5, 5)]
    first = [r["park_id"] for r in cat.first_ids(cat.latest_ids(c), 3).orderBy("seq").collect()]
    assert first == [10, 11, 12]


def test_null_parks_and_bad_ids_yield_nothing(spark):
    # Made-up entries: null parks, an id that is not an integer, a quoted id.
    lines = ['{"id":1,"parks":null}', '{"id":"x"}', '{"id":"7"}', '{"id":2,"parks":[{"id":1.5},{"id":"3"},null]}']
    c = _classified(spark, [(CATALOG_PATH, lines, None)])
    assert [r["park_id"] for r in cat.landed_ids(c).orderBy("seq").collect()] == [7, 3]


def test_body_ids_match_landed(spark):
    body = "[" + ",".join(CATALOG_LINES) + "]"
    df = spark.createDataFrame([(1, "eu", body)], "run_id BIGINT, region STRING, body STRING")
    assert [r["park_id"] for r in cat.body_ids(df).orderBy("seq").collect()] == [10, 11, 12, 13, 10]


def test_name_index_last_wins_and_collisions(spark):
    c = _classified(spark, [(CATALOG_PATH, CATALOG_LINES, None)])
    parks = cat.latest_parks(catalog_parks(usable(c)), c)
    index = {r["park_name"]: r["park_id"] for r in cat.name_index(parks).collect()}
    assert index == {"Lac Doré": 10, "Twin": 12}
    coll = {r["park_name"]: list(r["park_ids"]) for r in cat.name_collisions(parks).collect()}
    assert coll == {"Twin": [11, 12]}
    # Made-up requests: exact, other case and unknown names.
    req = spark.createDataFrame([(1, "Twin"), (2, "twin"), (3, None), (4, "Lac Doré")], "watch_id BIGINT, park_name STRING")
    got = {r["watch_id"]: r["park_id"] for r in cat.resolve_names(req, cat.name_index(parks)).collect()}
    assert got == {1: 12, 2: None, 3: None, 4: 10}


def test_latest_file_per_region_and_diff(spark):
    newer = ['{"id":1,"parks":[{"id":10},{"id":14}]}']
    c = _classified(spark, [(CATALOG_PATH, CATALOG_LINES, None), (LATER, newer, None)])
    latest = [r["park_id"] for r in cat.latest_ids(c).orderBy("seq").collect()]
    assert latest == [10, 14]
    diff = sorted((r["park_id"], r["change"]) for r in cat.snapshot_diff(c).collect())
    assert diff == [(11, "removed"), (12, "removed"), (13, "removed"), (14, "added")]
    seen = {r["park_id"]: (r["snapshots"], r["regions"]) for r in cat.first_last_seen(cat.landed_ids(c)).collect()}
    assert seen[10] == (2, 1) and seen[14] == (1, 1)
    rep = [(r["park_id"], r["occurrences"]) for r in cat.repeated_ids(cat.landed_ids(c)).collect()]
    assert rep == [(10, 2)]


def test_attribute_history_versions(spark):
    def line(name, lat):
        return '{"id":1,"parks":[{"id":5,"name":"%s","latitude":%s}]}' % (name, lat)

    files = [
        (CATALOG_PATH.replace("minute=05", f"minute={m:02d}"), [line(n, lat)], None)
        for m, n, lat in [(1, "A", "1.0"), (2, "A", "1.0"), (3, "B", "null"), (4, "B", "null"), (6, "A", "1.0")]
    ]
    c = _classified(spark, files)
    hist = cat.attribute_history(catalog_parks(usable(c))).orderBy("valid_from").collect()
    def t(m):
        return dt.datetime(2025, 3, 7, 4, m)

    assert [(r["valid_from"], r["valid_to"], r["snapshots"], r["park_name"]) for r in hist] == [
        (t(1), t(3), 2, "A"), (t(3), t(6), 2, "B"), (t(6), None, 1, "A")
    ]


def test_quality_report(spark):
    c = _classified(spark, [(CATALOG_PATH, CATALOG_LINES, None)])
    row = cat.quality_report(catalog_parks(usable(c))).first()
    assert (row["parks"], row["missing_id"], row["missing_coordinates"], row["zero_coordinates"],
            row["missing_timezone"], row["empty_timezone"]) == (5, 1, 3, 1, 3, 1)
