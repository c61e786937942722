import time
import uuid

from pyspark.sql import functions as F

from parkpulse.sources.http import TransportError, fetch_documents, replay_documents


class ScriptedTransport:
    """Made-up responses per URL, consumed in order; no network is used."""

    def __init__(self, script):
        self.script = script

    def __call__(self, url, timeout):
        key = url.rsplit("/", 1)[-1]
        step = self.script[key].pop(0)
        if step == "timeout":
            raise TransportError("timed out")
        return step


def test_retry_policy(spark):
    script = {
        "a": [(200, '{"lands":[],"rides":[]}')],
        "b": [(200, "not json")],
        "c": [(404, "")],
        "d": [(500, "")],
        "e": ["timeout", "timeout", (200, "{}")],
        "f": ["timeout", "timeout", "timeout"],
    }
    reqs = spark.createDataFrame([(i, f"http://service.test/{k}") for i, k in enumerate(script)], "request_id BIGINT, url STRING")
    transport = ScriptedTransport({k: list(v) for k, v in script.items()})
    got = {r["url"][-1]: (r["status"], r["attempts"], r["http_status"])
           for r in fetch_documents(reqs.coalesce(1), transport=transport, wait_seconds=0).collect()}
    assert got == {
        "a": ("ok", 1, 200), "b": ("bad_json", 1, 200), "c": ("not_found", 1, 404),
        "d": ("http_error", 1, 500), "e": ("ok", 3, 200), "f": ("transport_error", 3, None),
    }


def test_requests_in_flight_are_limited_over_all_tasks(spark, tmp_path):
    folder = str(tmp_path)

    def transport(url, timeout):
        start = time.time()
        time.sleep(0.05)
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(f"{start} {time.time()}")
        return 200, "{}"

    requests = spark.range(60).select(F.col("id").alias("request_id"), F.lit("http://service.test/x").alias("url")).repartition(13)
    assert fetch_documents(requests, transport, in_flight=5, tasks=2).where("status = 'ok'").count() == 60
    spans = [tuple(map(float, p.read_text().split())) for p in tmp_path.iterdir()]
    assert len(spans) == 60
    assert max(sum(a <= start < b for a, b in spans) for start, _ in spans) in (3, 4)  # two tasks of two each


def test_a_request_stays_with_its_task(spark):
    """If a task runs again, it makes the same requests, whatever order they came in."""
    requests = spark.range(50).select(F.col("id").alias("request_id"), F.lit("u").alias("url"), F.expr("array(named_struct("
        "'outcome', 'response', 'http_status', 200, 'body', '{}', 'sent_at', timestamp'2025-03-07'))").alias("recorded"))
    placed = [{tuple(r) for r in replay_documents(r).select("request_id", F.spark_partition_id()).collect()}
              for r in (requests.repartition(3), requests.orderBy(F.desc("request_id")))]
    assert placed[0] == placed[1] and len({part for _, part in placed[0]}) == 5
