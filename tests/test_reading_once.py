"""Jobs that use ride rows several times parse the landed lines once."""

import pytest
from pyspark.sql import functions as F

from parkpulse.operators import learn, observations
from parkpulse.plans import jobs, refresh, tables
from tests.conftest import landed_lines
from tests.fixtures import WAIT_FILES


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, fit", [("ride_closure_risk", "fit_closure"), ("wait_time_forecast", "fit_wait_forecast")])
def test_models_are_fitted_on_stored_rows(spark, tmp_path, monkeypatch, job, fit):
    landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES]).write.parquet(f"{tmp_path}/wait_files.parquet")
    plans, fitted = [], getattr(learn, fit)
    monkeypatch.setattr(learn, fit, lambda train: plans.append(_plan(train)) or fitted(train))
    getattr(jobs, job)(spark, str(tmp_path)).collect()
    assert len(plans) == 1 and "parseJson" not in plans[0]


def test_board_keeps_numbers_per_ride_and_sorts_no_rows(spark):
    lines = landed_lines(spark, [(p, ls, None) for p, ls in WAIT_FILES])
    assert "SortAggregate" not in _plan(observations.current_board(refresh.silver_ride_rows(lines)))
    # Made-up rows: at the greatest time one report is open, and the greatest wait is negative.
    rows = spark.sql("""SELECT 1L park_id, 2L ride_id, timestamp_seconds(t) timestamp, o is_open, w wait_time
        FROM VALUES (60, true, 90L), (120, false, -7L), (120, true, NULL), (120, NULL, -5L) AS v(t, o, w)""")
    got = observations.current_board(rows).select(F.unix_seconds("timestamp"), "is_open", "wait_time").collect()
    assert [tuple(r) for r in got] == [(120, True, -5)]


def test_written_rows_are_inspected_before_the_table_changes(spark, warehouse):
    rows = spark.sql("SELECT * FROM VALUES (1, DATE'2025-03-07'), (2, NULL) AS v(n, day)")
    seen = []
    assert tables.replace(rows, warehouse, F.col("day"), inspect=lambda df: seen.append(df.count())) == 1
    assert seen == [2] and tables.dates(spark, warehouse) == ["2025-03-07"]
    with pytest.raises(ZeroDivisionError):
        tables.replace(rows, warehouse, F.col("day"), inspect=lambda df: 1 / 0)
    assert tables.read(spark, warehouse, rows.schema).count() == 1
