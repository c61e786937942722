import datetime as dt
import json

from pyspark.sql import functions as F

from parkpulse.plans.collector import collect
from parkpulse.sources.http import replay_documents

AT = dt.datetime(2025, 3, 7, 4, 5, 30)
RECORDED = "array<struct<outcome: string, http_status: int, body: string, sent_at: timestamp>>"


def _answers(*bodies):
    """Made-up attempts, a second apart; None stands for a timeout."""
    return [("timeout" if b is None else "response", None if b is None else 200, b, AT + dt.timedelta(seconds=n)) for n, b in enumerate(bodies)]


def test_a_run_fetches_and_lands_catalog_and_parks(spark, tmp_path):
    catalog = [{"id": 1, "name": "Group", "parks": [{"id": 10}, {"id": 11}, {"name": "no id"}]}, {"id": 12, "name": "Alone"}, {"id": 2, "parks": [{"id": 10}, {"id": 13}]}]
    script = {
        ("eu", -1): _answers(None, json.dumps(catalog)), ("us", -1): _answers("[]"), ("asia", -1): _answers(None, None, None),
        ("eu", 10): _answers(None, None, '{"park_id":99,"rides":[]}'), ("eu", 11): _answers("<html>"), ("eu", 12): _answers('[{"a":1},{"a":2}]'),
    }
    recorded = spark.createDataFrame([(*key, value) for key, value in script.items()], f"region string, asked long, recorded {RECORDED}")
    runs = spark.createDataFrame([(7, r, "http://service.test/parks.json") for r in ("eu", "us", "asia")], "run_id long, region string, url string")

    def fetcher(requests):
        return replay_documents(requests.withColumn("asked", F.coalesce("park_id", F.lit(-1))).join(recorded, ["region", "asked"], "left"))

    found = collect(runs, fetcher, str(tmp_path)).orderBy("region", "seq").collect()
    assert [(r["region"], r["park_id"], r["status"], r["attempts"]) for r in found] == [
        ("asia", None, "transport_error", 3), ("eu", None, "ok", 2), ("eu", 10, "ok", 3), ("eu", 11, "bad_json", 1), ("eu", 12, "ok", 1),
        ("eu", 10, "ok", 3), ("eu", 13, "transport_error", 3), ("us", None, "ok", 1)]
    assert len({r["request_id"] for r in found}) == len(found)
    files = {p.name: p.read_text().splitlines() for p in tmp_path.rglob("*.json")}
    assert [json.loads(line) for line in files.pop("parks_list_eu.json")] == catalog
    assert {name: [json.loads(line) for line in lines] for name, lines in files.items()} == {
        "park_10.json": [{"park_id": 10, "rides": []}], "park_12.json": [{"a": 1}, {"a": 2}]}
    # Park 10 is listed twice and so fetched twice, but the later write is the file.
    assert sorted((r["park_id"] or 0, r["lines"]) for r in found if r["region"] == "eu") == [(0, 3), (10, 0), (10, 1), (11, 0), (12, 2), (13, 0)]
