"""The newest rows equal those of the whole lake, and scans are kept to the days they lie on."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_frames_close, assert_same
from tidemark.operators import newest, serving
from tidemark.plans import lake as lake_jobs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [1, 7, 100, 100_000])
def test_recent_alerts_are_those_of_the_whole_lake(spark, data_root, name, n):
    lake = lake_jobs.load_lake(spark, f"{data_root}/{name}")
    got, want = newest.recent_alerts(lake, n).toPandas(), serving.recent_alerts(lake, n).toPandas()
    assert len(want) == min(n, len(want)) > 0
    assert_frames_close(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latest_rows_equal_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(lake_jobs.latest_per_symbol(spark, folder), folder, serving.LATEST_PER_SYMBOL_SQL)


def _lake(spark, path, days):
    """A lake file for each day; the symbol OLD ends on the first day."""
    for day in days:
        rows = [("OLD" if day == days[0] else "NEW", dt.datetime(2031, 1, day, h, tzinfo=dt.timezone.utc), 0.5) for h in range(24)]
        table = spark.createDataFrame(rows, "symbol string, window_start timestamp, volatility double")
        table.selectExpr("*", "0D sentiment_score", "'' sample_headline", "1L batch_id", "window_start processed_at").coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _scan_filters(frame) -> str:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("PushedFilters"):]


def test_only_days_of_newest_rows_are_scanned(spark, tmp_path):
    lake = _lake(spark, str(tmp_path / "lake"), range(1, 21))
    kept = newest.last_days_of_symbols(lake)
    assert {r["window_start"].day for r in kept.select("window_start").distinct().collect()} == {1, 20}
    assert "LessThan(window_start,2031-01-02" in _scan_filters(kept)
    recent = newest.recent_alerts(lake, 30)
    assert "GreaterThanOrEqual(window_start,2031-01-19" in _scan_filters(recent)
    assert recent.count() == 30


def test_spans_of_days():
    day = lambda n: dt.date(2031, 1, n)
    assert newest.day_spans([day(3), day(1), day(2), day(9), day(3)]) == [(day(1), day(4)), (day(9), day(10))]


def test_an_empty_lake_has_no_newest_rows(spark, data_root):
    lake = lake_jobs.load_lake(spark, f"{data_root}/sf0.001").limit(0)
    assert newest.recent_alerts(lake).count() == newest.last_days_of_symbols(lake).count() == 0
