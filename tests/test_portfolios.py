"""Portfolio values of literal holdings and prices."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import portfolios

LAKE = "symbol string, window_start timestamp, batch_id long, processed_at timestamp, avg_price double"
HOLDINGS = "customer_id long, symbol string, units double"


def _row(symbol, day, hour, batch, price):
    start = dt.datetime(2031, 3, day, hour, tzinfo=dt.timezone.utc)
    return symbol, start, batch, start + dt.timedelta(minutes=batch), price


def test_prices_carry_over_and_missing_ones_are_counted(spark):
    lake = [
        _row("A", 1, 5, 1, 10.0), _row("A", 1, 5, 2, 11.0), _row("A", 1, 4, 3, 99.0),  # the last minute, written last
        _row("A", 3, 0, 4, float("nan")), _row("A", 3, 1, 4, None), _row("A", 3, 2, 4, 0.0),  # no prices
        _row("B", 3, 23, 4, 2.0), _row(None, 5, 0, 5, 7.0),  # a day without any known symbol still counts
    ]
    holdings = [(1, "A", 1.0), (1, "A", 2.0), (1, "B", 10.0), (2, "B", 1.0), (3, "Z", 5.0),
                (None, "A", 1.0), (4, None, 1.0), (5, "A", float("inf")), (6, "A", None)]
    found = portfolios.portfolio_values(spark.createDataFrame(holdings, HOLDINGS), spark.createDataFrame(lake, LAKE))
    got = {(r["customer_id"], r["day"].day): tuple(r)[2:] for r in found.collect()}
    assert got == {
        (1, 1): (33.0, 2, 1), (1, 3): (53.0, 2, 0), (1, 5): (53.0, 2, 0),
        (2, 1): (0.0, 1, 1), (2, 3): (2.0, 1, 0), (2, 5): (2.0, 1, 0),
        (3, 1): (0.0, 1, 1), (3, 3): (0.0, 1, 1), (3, 5): (0.0, 1, 1),
    }


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], LAKE)
    assert portfolios.portfolio_values(spark.createDataFrame([(1, "A", 1.0)], HOLDINGS), none).collect() == []
    assert portfolios.portfolio_values(spark.createDataFrame([], HOLDINGS), none).collect() == []
