"""Candles equal those from single trades; revisions can be read back as of any time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators import candles, revisions
from tidemark.plans import queries


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_candles_equal_sql(spark, data_root, name):
    assert_same(queries.price_candles(spark, f"{data_root}/{name}"), f"{data_root}/{name}", candles.PRICE_CANDLES_SQL)


def _time(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2031, 3, 4, 0, minute, second, tzinfo=dt.timezone.utc)


def test_merged_volatility_keeps_its_digits(spark):
    """Large prices that differ by little, in several parts of one window."""
    rows = [(_time(m, s), 0, m * 60 + s, "A", 1e8 + (m * 7 + s) % 5, 1.0) for m in range(10) for s in range(0, 60, 7)]
    rows += [(_time(11), 0, 9999, "A", None, 2.0), (_time(12), 0, 10000, "B", None, None), (None, 0, 10001, "A", 5.0, 1.0)]
    trades = spark.createDataFrame(rows, "event_ts timestamp, partition int, offset long, symbol string, price double, quantity double")
    got = {(r["symbol"], r["interval_minutes"]): r for r in candles.price_candles(trades, (5, 60)).where("window_start = '2031-03-04'").collect()}
    prices = [r[4] for r in rows if r[3] == "A" and r[0] and r[4]]
    mean = sum(prices) / len(prices)
    spread = (sum((p - mean) ** 2 for p in prices) / (len(prices) - 1)) ** 0.5
    hour = got["A", 60]
    assert hour["volatility"] == pytest.approx(spread / mean, rel=1e-9)
    assert (hour["open"], hour["close"], hour["trade_count"], hour["volume"]) == (prices[0], prices[-1], len(prices) + 1, len(prices) + 2.0)
    assert tuple(got["B", 60])[3:] == (None, None, None, None, None, None, 1, 0.0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_revisions_equal_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    found = queries.macro_revisions(spark, folder)
    assert_same(found, folder, revisions.MACRO_REVISIONS_SQL)


def test_values_of_a_past_time_can_be_read_back(spark):
    sent = [(1, 5.0), (2, 5.0), (3, 6.0), (3, 4.0), (4, 5.0), (5, None)]
    rows = [("S", "2031-01-01", _time(m), v) for m, v in sent] + [("S", None, _time(1), 1.0), ("T", "x", _time(4), 2.0)]
    table = spark.createDataFrame(rows * 2, "series_id string, date string, event_ts timestamp, value double").orderBy(F.rand(1))
    found = revisions.macro_revisions(table).cache()
    assert [(r["version"], r["value"]) for r in found.where("series_id = 'S'").orderBy("version").collect()] == [(1, 5.0), (2, 6.0), (3, 5.0)]
    known = {m: sorted((r["series_id"], r["value"]) for r in revisions.known_at(found, _time(m)).collect()) for m in range(6)}
    assert known == {0: [], 1: [("S", 5.0)], 2: [("S", 5.0)], 3: [("S", 6.0)], 4: [("S", 5.0), ("T", 2.0)], 5: [("S", 5.0), ("T", 2.0)]}
