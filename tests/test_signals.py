"""Price moves after news and between symbols against SQL and literal cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_frames_close, assert_same
from tidemark.operators import correlations, impact
from tidemark.plans import queries

PRICES = "symbol string, event_ts timestamp, partition int, offset long, price double"


def _time(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2031, 3, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_news_impact_equals_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(queries.news_impact(spark, folder), folder, impact.NEWS_IMPACT_SQL)


def test_prices_at_the_edges_of_the_horizon(spark):
    trades = [
        ("A", _time(-600), 0, 1, 10.0),  # long before the articles, but still the last price
        ("A", _time(15), 0, 2, 20.0),  # just within the horizon of the first article
        ("A", _time(15), 0, 3, 30.0), ("A", _time(15), 0, 3, 30.0),  # the same instant: the later position counts
        ("B", _time(0), 0, 4, 8.0),  # at the moment of the first article: before it
        ("B", _time(15, 1), 0, 5, 4.0),  # a second too late for the first article
        ("C", _time(1), 0, 6, 5.0),  # no price before the first article
        ("C", _time(3), 0, 7, None), ("C", _time(3), 0, 8, 0.0), (None, _time(3), 0, 9, 1.0), ("C", None, 0, 10, 1.0),
    ]
    articles = [(_time(0), 1.0), (_time(0), 1.0), (_time(2), -1.0), (_time(40), 0.0)]
    prices = impact.last_prices(spark.createDataFrame(trades, PRICES))
    found = impact.news_impact(prices, spark.createDataFrame(articles, "timestamp timestamp, sentiment_score double"))
    assert sorted(map(tuple, found.collect())) == [("A", -1.0, 1, 1, 0, 3.0), ("A", 1.0, 2, 2, 0, 3.0), ("B", -1.0, 1, 0, 1, 0.5)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_correlations_equal_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(queries.symbol_correlations(spark, folder), folder, correlations.SYMBOL_CORRELATIONS_SQL)


def test_bands_of_symbols_change_nothing(spark, data_root):
    moves = correlations.price_moves(queries.trade_bars(spark, f"{data_root}/sf0.01")).cache()
    whole, split = (correlations.symbol_correlations(moves, 2, size).toPandas() for size in (1000, 7))
    assert len(whole) > 100
    assert (split.symbol_a < split.symbol_b).all()
    # Two or three minutes can be so nearly alike that rounding decides the correlation.
    steady = whole.minute_count >= 10
    assert_frames_close(split[split.minute_count >= 10], whole[steady])
    assert_frames_close(split[["symbol_a", "symbol_b", "minute_count"]], whole[["symbol_a", "symbol_b", "minute_count"]])


def test_correlation_of_known_moves(spark):
    steps = [0.01, -0.02, 0.03, 0.0]
    rows = [("A", _time(m), s) for m, s in enumerate(steps)] + [("B", _time(m), -2 * s) for m, s in enumerate(steps)]
    rows += [("C", _time(m), 0.0) for m in range(4)] + [("D", _time(m), 0.5) for m in range(2)]
    found = correlations.symbol_correlations(spark.createDataFrame(rows, "symbol string, window_start timestamp, move double"), 3)
    got = {(r["symbol_a"], r["symbol_b"]): (r["minute_count"], r["correlation"]) for r in found.collect()}
    assert got == {("A", "B"): (4, pytest.approx(-1.0)), ("A", "C"): (4, None), ("B", "C"): (4, None)}
