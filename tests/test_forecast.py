"""Volatility forecasts: equal to SQL over whole tables, learned from the past only, better than the last value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators import forecast
from tidemark.plans import queries

TRADES = "symbol string, event_ts timestamp, timestamp timestamp, price double"
START = dt.datetime(2031, 3, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecasts_equal_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(queries.volatility_forecast(spark, folder), folder, forecast.VOLATILITY_FORECAST_SQL)


def _minute(symbol: str, minute: int, swing: float, landed: float = 0.5) -> list[tuple]:
    """Two made-up trades around a price of 100, landing so many minutes after the minute began."""
    at = START + dt.timedelta(minutes=minute, seconds=5)
    return [(symbol, at, START + dt.timedelta(minutes=minute + landed), 100.0 + side * swing) for side in (-1, 1)]


def _forecasts(spark, trades: list[tuple]) -> dict:
    rows = forecast.forecast_rows(forecast.minute_volatility(spark.createDataFrame(trades, TRADES)))
    return {(r.symbol, int((r.window_start.astimezone(dt.timezone.utc) - START).total_seconds() // 60)): r for r in
            forecast.volatility_forecast(rows).collect()}


def test_a_pattern_is_learned_from_complete_hours(spark):
    # Calm and wild minutes take turns, which the last volatility always gets wrong.
    trades = [t for m in range(180) for t in _minute("A", m, 0.1 if m % 2 else 3.0)]
    found = _forecasts(spark, trades)
    assert len(found) == 180 and found["A", 180].volatility is None
    first, later = found["A", 59], found["A", 179]
    assert first.learned_from == 0 and first.forecast == pytest.approx(first.last_volatility) and first.alert_chance == 1
    assert later.learned_from == 60 and later.alert_chance == pytest.approx(5 / 65)
    assert later.forecast < 0.1 * later.last_volatility
    assert found["A", 178].alert_chance == pytest.approx(59 / 64) and found["A", 178].learned_from == 59


def test_late_trades_change_no_earlier_forecast(spark):
    trades = [t for m in range(130) for t in _minute("A", m, 0.1 + m % 3)]
    before = _forecasts(spark, trades)
    after = _forecasts(spark, trades + _minute("A", 30, 50.0, landed=95))
    # What landed in minute 125 is known to no forecast of the hours before.
    known = ("last_volatility", "forecast", "alert_chance")
    for key, row in before.items():
        if key[1] < 60:
            assert [after[key][c] for c in known] == [row[c] for c in known]
    # The minute isn't complete before that, so the hours until then learn from one minute less.
    assert sum(r.learned_from for r in after.values()) < sum(r.learned_from for r in before.values())
    assert after["A", 30].volatility > before["A", 30].volatility


def test_symbols_without_recent_volatility_have_no_forecast(spark):
    single = [t for m in (0, 70, 71) for t in _minute("B", m, 1.0)[:1]]
    stale = _minute("C", 0, 1.0) + _minute("C", 59, 1.0)[:1] + _minute("C", 60, 1.0)[:1]
    unseen = _minute("D", 5, 1.0, landed=3)
    untimed = [("E", None, START, 1.0), (None, START, START, 1.0)]
    assert sorted(_forecasts(spark, single + stale + unseen + untimed)) == [("C", 1), ("C", 60)]
    assert _forecasts(spark, untimed) == {}


def test_better_than_the_last_volatility(spark, data_root):
    found = queries.volatility_forecast(spark, f"{data_root}/sf0.1").where("volatility is not null")

    def error(column):
        return F.avg(F.pow(F.ln(F.greatest(column, F.lit(forecast.FLOOR)) / F.greatest("volatility", F.lit(forecast.FLOOR))), F.lit(2)))

    model, last = found.agg(error("forecast"), error("last_volatility")).first()
    assert model < 0.8 * last
