from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.operators import enrich, episodes, feed_quality, macro, news
from tidemark.plans import queries


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_news_sentiment(spark, folder):
    assert_same(queries.news_sentiment(spark, folder), folder, news.NEWS_SENTIMENT_SQL)


def test_news_windows(spark, folder):
    assert_same(queries.news_windows(spark, folder), folder, news.NEWS_WINDOWS_SQL)


def test_news_windows_dedup(spark, folder):
    assert_same(queries.news_windows_dedup(spark, folder), folder, news.NEWS_WINDOWS_DEDUP_SQL)


def test_macro_daily_values(spark, folder):
    assert_same(queries.macro_daily_values(spark, folder), folder, macro.MACRO_DAILY_VALUES_SQL)


def test_macro_daily_latest(spark, folder):
    assert_same(queries.macro_daily_latest(spark, folder), folder, macro.MACRO_DAILY_LATEST_SQL)


def test_macro_snapshot(spark, folder):
    assert_same(queries.macro_snapshot(spark, folder), folder, macro.MACRO_SNAPSHOT_SQL, json_columns=("macro_snapshot",))


def test_current_macro_snapshot(spark, folder):
    assert_same(
        queries.current_macro_snapshot(spark, folder), folder, macro.CURRENT_MACRO_SNAPSHOT_SQL,
        json_columns=("macro_snapshot",),
    )


def test_join_news(spark, folder):
    assert_same(queries.join_news(spark, folder), folder, enrich.JOIN_NEWS_SQL)


def test_join_macro(spark, folder):
    assert_same(queries.join_macro(spark, folder), folder, enrich.JOIN_MACRO_SQL, json_columns=("macro_snapshot",))


def test_market_intelligence(spark, folder):
    assert_same(
        queries.market_intelligence(spark, folder), folder, enrich.MARKET_INTELLIGENCE_SQL,
        json_columns=("macro_snapshot",),
    )


def test_market_alerts(spark, folder):
    assert_same(
        queries.market_alerts(spark, folder), folder, enrich.MARKET_ALERTS_SQL, json_columns=("macro_snapshot",)
    )


def test_alert_episodes(spark, folder):
    got = queries.alert_episodes(spark, folder)
    assert_same(got, folder, episodes.ALERT_EPISODES_SQL)
    total = got.agg({"alert_count": "sum"}).first()[0] or 0
    assert total == queries.market_alerts(spark, folder).count()


def test_feed_quality(spark, folder):
    assert_same(queries.feed_quality(spark, folder), folder, feed_quality.FEED_QUALITY_SQL)
