import json
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkpulse.functions.json import parse_line
from parkpulse.operators.components import connected_components
from parkpulse.operators.graph import components
from parkpulse.operators.summaries import stratified_sample
from parkpulse.plans.incremental import cutoff_at
from parkpulse.sources import bronze
from parkpulse.sources.landed import landed_months

MINUTE = "year=2025/month=03/day=07/hour=04/minute=05"


def test_files_that_span_batches_land_whole(spark, tmp_path):
    rows = [(f"source=queue_times/{MINUTE}/park_{p}.json", i, f'{{"park_id":{p},"n":{i}}}') for p in range(3) for i in range(5)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        lines = spark.createDataFrame(rows, "file_path STRING, line_no INT, line STRING").repartition(1)
        written = bronze.land_ndjson(lines, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r["lines"] for r in written) == [5, 5, 5]
    read = [(path, i, line) for path in {r[0] for r in rows} for i, line in enumerate((tmp_path / path).read_text().splitlines())]
    assert sorted(read) == sorted(rows)


def test_registering_another_folder_reads_that_folder(spark, tmp_path):
    for name, parks in (("a", 1), ("b", 3)):
        rows = [(f"source={s}/{MINUTE}/f{p}.json", 0, f'{{"park_id":{p},"id":{p}}}') for s in bronze.BRONZE_TABLES for p in range(parks)]
        bronze.land_ndjson(spark.createDataFrame(rows, "file_path STRING, line_no INT, line STRING"), str(tmp_path / name)).count()
        schema = bronze.register_bronze_tables(spark, str(tmp_path / name), "landing_test")
        assert spark.table("landing_test.queue_times").count() == parks
    assert [tuple(r) for r in schema.where("table_name = 'queue_times' AND position <= 4").orderBy("position").collect()] == [
        ("queue_times", 1, "park_id", "BIGINT", False), ("queue_times", 2, "lands", "JSON", False),
        ("queue_times", 3, "rides", "JSON", False), ("queue_times", 4, "year", "STRING", True)]


def test_reading_landed_folders(spark, tmp_path):
    folders = {"06": [{"park_id": "5", "lands": [{"id": 1}], "rides": None, "more": 1}, {"park_id": "x", "rides": {"id": 2}}],
               "6": [{"park_id": 7}], "60": [{}, {}]}
    broken = ['{"park_id":1', '[{"park_id":1},{"park_id":2}]', '{"park_id":3} and more', "null", "4", ""]
    rows = [(f"source=queue_times/{MINUTE[:-2]}{m}/a.json", i, json.dumps(d)) for m, docs in folders.items() for i, d in enumerate(docs)]
    rows += [(f"source=queue_times/{MINUTE[:-2]}6/b.json", i, line) for i, line in enumerate(broken)]
    rows += [(f"source=parks_metadata/{MINUTE}/c.json", 0, '{"id":12,"name":" Ünder ","parks":[]}'),
             (f"source=parks_metadata/{MINUTE}/c.json", 1, '{"id":1.5,"name":{"en":"E"}}')]
    bronze.land_ndjson(spark.createDataFrame(rows, "file_path STRING, line_no INT, line STRING"), str(tmp_path / "in")).count()
    found = bronze.read_sources(spark, str(tmp_path / "in"), str(tmp_path / "out")).drop("year", "month", "day", "hour").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("queue_times", "06", 5, None, '[{"id":1}]', None, None), ("queue_times", "06", None, None, None, '{"id":2}', None),
        ("queue_times", "6", 7, None, None, None, None), *[("queue_times", "60", None, None, None, None, None)] * 2,
        ("parks_metadata", "05", 12, " Ünder ", None, None, "[]"), ("parks_metadata", "05", None, None, None, None, None)], key=repr)
    kept = spark.read.parquet(str(tmp_path / "out")).select("source", "minute", "corrupt").collect()
    assert sorted(map(tuple, kept)) == sorted(("queue_times", "6", line) for line in broken)


def test_a_line_is_one_json_value(spark):
    good = ['{"a":1}', ' {"a":[1]} ', "[]", "null", '"x"', '{"x":1,"x":2}']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1}} x', '1,"w":2', "1,2", "", "{"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "line STRING").select("line", parse_line(F.col("line")).isNotNull().alias("ok"))
    assert {r["line"]: r["ok"] for r in rows.collect()} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_components_match_union_find(spark):
    random = np.random.RandomState(5)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    edges = chain + random.randint(0, 300, (200, 2)).tolist() + [(None, 4), (7, 7)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    found = connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for x in parent}
    assert len(found) == len(parent)


def test_long_chain_of_companies_is_one_group(spark):
    listed = [(c, p) for c in range(1, 41) for p in (c, c + 1)]
    found = components(spark.createDataFrame(listed, "company_id LONG, park_id LONG")).collect()
    assert {(r["component_id"], r["companies"], r["parks"]) for r in found} == {(1, 40, 41)}
    assert len(found) == 41


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_cutoff_does_not_depend_on_the_host_zone(spark, zone):
    lines = spark.range(11).select(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 3600).alias("landed_at"))
    before = os.environ.get("TZ")
    os.environ["TZ"] = zone
    time.tzset()
    try:
        assert lines.where(F.col("landed_at") <= F.lit(cutoff_at(lines))).count() == 9
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_sample_repeats_with_any_partitioning(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("park_id"), F.col("id").alias("line_id"))
    draws = [{r["line_id"] for r in stratified_sample(rows.repartition(n), per_group=10).collect()} for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 30


def test_landed_months_are_read_by_name(spark, tmp_path):
    # Folder names as a faulty collector might spell them; one of them would also match as a pattern.
    paths = [f"source={s}/year=2025/month={m}/day=1/hour=2/minute=3/a.json" for s in bronze.BRONZE_TABLES for m in ("1", "[12]", "2")]
    rows = spark.createDataFrame([(p, 0, '{"park_id":1,"id":1}') for p in paths], "file_path STRING, line_no INT, line STRING")
    bronze.land_ndjson(rows, str(tmp_path / "in")).count()
    assert landed_months(spark, str(tmp_path / "in"), "queue_times") == ["year=2025/month=1", "year=2025/month=2", "year=2025/month=[12]"]
    found = bronze.read_sources(spark, str(tmp_path / "in"), str(tmp_path / "out")).select("source", "month").collect()
    assert sorted(map(tuple, found)) == sorted((s, m) for s in bronze.BRONZE_TABLES for m in ("1", "2", "[12]"))
