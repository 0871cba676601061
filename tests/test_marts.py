from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.operators import marts
from tidemark.plans import lake as lake_queries


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_market_risk_signals(spark, folder):
    assert_same(lake_queries.market_risk_signals(spark, folder), folder, marts.MARKET_RISK_SIGNALS_SQL)


def test_asset_sentiment(spark, folder):
    assert_same(lake_queries.asset_sentiment(spark, folder), folder, marts.ASSET_SENTIMENT_SQL)


def test_macro_enriched_prices(spark, folder):
    assert_same(lake_queries.macro_enriched_prices(spark, folder), folder, marts.MACRO_ENRICHED_PRICES_SQL)
