from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.operators import bars
from tidemark.plans import queries
from tidemark.sources import messages


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_trades(spark, folder):
    assert_same(queries.decode_trades(spark, folder), folder, messages.DECODE_TRADES_SQL)


def test_decode_news(spark, folder):
    assert_same(queries.decode_news(spark, folder), folder, messages.DECODE_NEWS_SQL)


def test_decode_macro(spark, folder):
    assert_same(queries.decode_macro(spark, folder), folder, messages.DECODE_MACRO_SQL)


def test_trade_bars(spark, folder):
    assert_same(queries.trade_bars(spark, folder), folder, bars.TRADE_BARS_SQL)


def test_volatile_minutes(spark, folder):
    assert_same(queries.volatile_minutes(spark, folder), folder, bars.VOLATILE_MINUTES_SQL)
