import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parkpulse.operators.sketches import daily_rides, rides_between, rides_per_period
from parkpulse.plans.layout import ride_lookups, write_layout

ROWS = "timestamp timestamp, park_id long, ride_id long, is_open boolean"


def test_periods_count_each_ride_once(spark):
    draw, first = random.Random(1), dt.date(2025, 3, 1)
    rows = []
    for day in (0, 1, 2, 5, 9, 30):
        for park, rides in ((1, 20), (2, 3000), (3, 90)):
            for ride in draw.sample(range(rides), rides // 2):
                at = dt.datetime.combine(first + dt.timedelta(day), dt.time(draw.randrange(24)))
                rows += [(at, park, ride, True)] * draw.randrange(1, 3) + [(at, park, ride + 5000, draw.choice([False, None]))]
    rows += [(dt.datetime(2025, 3, 4), None, 1, True), (dt.datetime(2025, 3, 4), 1, None, True)]
    ran = {(r[0].date(), r[1], r[2]) for r in rows if r[3] and r[1] and r[2] is not None}
    expected = defaultdict(set)
    for day in range(31):
        last = first + dt.timedelta(day)
        for days in (1, 7, 28):
            for date, park, ride in ran:
                if 0 <= (last - date).days < days:
                    expected[last, days, park].add(ride)
                    expected[last, days, None].add((park, ride))
    summaries = daily_rides(spark.createDataFrame(rows, ROWS)).cache()
    found = {tuple(r)[:3]: r["distinct_rides"] for r in rides_per_period(summaries).collect()}
    assert found.keys() == expected.keys()
    for key, rides in expected.items():
        assert abs(found[key] - len(rides)) <= (0 if len(rides) < 100 else 0.05 * len(rides)), key
    some = {r["park_id"]: r["distinct_rides"] for r in rides_between(summaries, first + dt.timedelta(1), first + dt.timedelta(4)).collect()}
    assert some[1] == len({r for d, p, r in ran if p == 1 and 1 <= (d - first).days <= 4}) and set(some) == {1, 2, 3, None}


def test_lookups_by_either_column_read_few_files(spark, tmp_path):
    draw, start = random.Random(1), dt.datetime(2025, 3, 7)
    rows = [(start + dt.timedelta(minutes=5 * draw.randrange(288)), draw.choice([None, 16, 16, 16, *range(30)]), n, True) for n in range(20_000)]
    table = spark.createDataFrame(rows, ROWS)
    write_layout(table.repartition(7), str(tmp_path / "t"), ("park_id", "timestamp"), 32)
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.exceptAll(table).count() == 0 and stored.count() == len(rows)
    files = [pq.ParquetFile(p) for p in (tmp_path / "t").glob("*.parquet")]
    assert len(files) <= 32

    def holding(column, low, high):
        at = files[0].schema_arrow.names.index(column)
        stats = [f.metadata.row_group(g).column(at).statistics for f in files for g in range(f.num_row_groups)]
        return sum(s.has_min_max and s.min < high and s.max >= low for s in stats)

    shares = defaultdict(list)
    for r in ride_lookups(stored).collect():
        park, hour = r["park_id"], r["hour_start"]
        own = [row for row in rows if (row[1] == park if park is not None else hour <= row[0] < hour + dt.timedelta(hours=1))]
        assert (r["matching_rows"], r["files"]) == (len(own), len(files))
        if park is not None:
            assert r["files_read"] == holding("park_id", park, park + 1)
        found_in = stored.where(F.col("park_id") == park) if park in (0, 16) else None
        if found_in is not None:
            assert found_in.select(F.input_file_name()).distinct().count() <= r["files_read"]
        shares[park is None].append(r["files_read"] / r["files"])
    assert len(shares[False]) == 30 and len(shares[True]) == 24
    assert all(sum(s) / len(s) <= 0.4 for s in shares.values())
