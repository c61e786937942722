import datetime as dt
import json



from parkpulse.operators import fetch
from parkpulse.schemas import FETCH_LOG

T0 = dt.datetime(2026, 6, 1, 9, 10, 30)


def _log(spark, requests):
    """A made-up attempt log: requests = [(request_id, target, park_id, [(outcome, status, body), ...])]."""
    rows, aid = [], 1
    for rid, target, park, attempts in requests:
        for n, (outcome, status, body) in enumerate(attempts, start=1):
            rows.append((aid, 1, "eu", rid, target, park, n, T0 + dt.timedelta(seconds=aid), outcome, status, body))
            aid += 1
    return spark.createDataFrame(rows, FETCH_LOG)


OK = ("response", 200)
CASES = [
    (1, [(*OK, '{"lands":[],"rides":[]}')], "ok", True),
    (2, [(*OK, "{}")], "ok", True),
    (3, [(*OK, '{"park_id":99}')], "ok", True),
    (4, [(*OK, '[{"rides":[]},{"rides":[]}]')], "ok", True),
    (5, [(*OK, "[]")], "ok", False),
    (6, [(*OK, "null")], "ok", False),
    (7, [(*OK, "<html>oops</html>")], "bad_json", False),
    (8, [("response", 404, "not here")], "not_found", False),
    (9, [("response", 500, "")], "http_error", False),
    (10, [("response", 429, "")], "http_error", False),
    (11, [("timeout", None, None), ("timeout", None, None), (*OK, "{}")], "ok", True),
    (12, [("timeout", None, None), ("connect_error", None, None), ("timeout", None, None)], "transport_error", False),
]


def test_outcomes_and_validity(spark):
    log = _log(spark, [(rid, "park", 7, attempts) for rid, attempts, _, _ in CASES])
    got = {r["request_id"]: r for r in fetch.with_validity(fetch.request_outcomes(log)).collect()}
    for rid, attempts, status, valid in CASES:
        assert got[rid]["status"] == status, rid
        assert got[rid]["valid"] == valid, rid
        assert got[rid]["attempts"] == len(attempts)
    summary = fetch.run_summary(fetch.request_outcomes(log)).first()
    assert (summary["requested"], summary["valid"], summary["not_found"], summary["http_error"],
            summary["bad_json"], summary["transport_error"]) == (12, 5, 1, 2, 1, 1)


def test_tagging_and_landing_rows(spark):
    log = _log(spark, [(rid, "park", 7, attempts) for rid, attempts, _, _ in CASES[:4]])
    rows = fetch.tag_payloads(fetch.request_outcomes(log)).collect()
    # All four map to the same file (same minute); the latest request wins.
    assert {r["request_id"] for r in rows} == {4}
    assert [json.loads(r["line"]) for r in sorted(rows, key=lambda r: r["line_no"])] == [{"rides": []}, {"rides": []}]
    assert all(r["park_id"] is None for r in rows)
    one = _log(spark, [(3, "park", 7, [(*OK, '{"park_id":99,"a":[1]}')])])
    (row,) = fetch.tag_payloads(fetch.request_outcomes(one)).collect()
    assert json.loads(row["line"]) == {"park_id": 7, "a": [1]}
    assert row["file_path"] == "source=queue_times/year=2026/month=06/day=01/hour=09/minute=10/park_7.json"


def test_gates(spark):
    catalog_ok = [(*OK, '[{"id":1,"parks":[{"id":7}]}]')]
    log = _log(spark, [(1, "catalog", None, catalog_ok), (2, "park", 7, [(*OK, "[]")])])
    assert fetch.gate_decisions(fetch.request_outcomes(log)).first()["decision"] == "no_valid_payload"
    log = _log(spark, [(1, "catalog", None, [(*OK, "[]")])])
    assert fetch.gate_decisions(fetch.request_outcomes(log)).first()["decision"] == "catalog_empty"
    log = _log(spark, [(1, "catalog", None, [("response", 503, "")])])
    assert fetch.gate_decisions(fetch.request_outcomes(log)).first()["decision"] == "catalog_failed"
    log = _log(spark, [(1, "catalog", None, catalog_ok), (2, "park", 7, [(*OK, "{}")])])
    assert fetch.gate_decisions(fetch.request_outcomes(log)).first()["decision"] == "refresh"


def test_concurrency_touching_intervals_overlap(spark):
    rows = []
    # Made-up requests: [0,2], [2,4] touch at 2; [5,5] alone.
    spans = {1: (0, 2), 2: (2, 4), 3: (5, 5)}
    aid = 1
    for rid, (a, b) in spans.items():
        for n, s in enumerate(sorted({a, b}), start=1):
            rows.append((aid, 1, "eu", rid, "park", rid, n, T0 + dt.timedelta(seconds=s), "timeout" if s != b else "response", 200 if s == b else None, "{}" if s == b else None))
            aid += 1
    prof = fetch.concurrency_profile(spark.createDataFrame(rows, FETCH_LOG)).first()
    assert (prof["requests"], prof["max_in_flight"], prof["span_seconds"]) == (3, 2, 5.0)


def test_outcomes_match_reference_sql(spark, tmp_path):
    import duckdb

    log = _log(spark, [(rid, "park", 7, attempts) for rid, attempts, _, _ in CASES])
    path = str(tmp_path / "fetch_log.parquet")
    log.write.parquet(path)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW fetch_log AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = {r[0]: (r[5], r[6], r[7]) for r in con.sql(fetch.FETCH_OUTCOMES_SQL).fetchall()}
    got = {r["request_id"]: (r["attempts"], r["status"], r["http_status"]) for r in fetch.request_outcomes(log).collect()}
    assert got == want
