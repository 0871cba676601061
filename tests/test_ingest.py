from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_frame
from tidemark.plans import ingest
from tidemark.sources import articles, exchange, observations


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_normalize_trades(spark, folder):
    assert_same(ingest.normalize_trades(spark, folder), folder, exchange.NORMALIZE_TRADES_SQL)


def test_trade_ingest(spark, folder):
    assert_same(ingest.trade_ingest(spark, folder), folder, exchange.TRADE_INGEST_SQL)


def test_rejected_trade_frames(spark, folder):
    assert_same(ingest.rejected_trade_frames(spark, folder), folder, exchange.REJECTED_TRADE_FRAMES_SQL)


def test_frames_accounted_once(spark, folder):
    total = duckdb_frame(folder, "SELECT count(*) n FROM exchange_frames")["n"][0]
    assert ingest.normalize_trades(spark, folder).count() + ingest.rejected_trade_frames(spark, folder).count() == total


def test_news_ingest(spark, folder):
    assert_same(ingest.news_ingest(spark, folder), folder, articles.NEWS_INGEST_SQL)


def test_rejected_news_responses(spark, folder):
    assert_same(ingest.rejected_news_responses(spark, folder), folder, articles.REJECTED_NEWS_RESPONSES_SQL)


def test_search_articles(spark, folder):
    assert_same(ingest.search_articles(spark, folder), folder, articles.SEARCH_ARTICLES_SQL)


def test_flatten_observations(spark, folder):
    assert_same(ingest.flatten_observations(spark, folder), folder, observations.FLATTEN_OBSERVATIONS_SQL)


def test_macro_ingest(spark, folder):
    assert_same(ingest.macro_ingest(spark, folder), folder, observations.MACRO_INGEST_SQL)


def test_indicator_export(spark, folder, tmp_path):
    df = ingest.indicator_export(spark, folder, csv_path=str(tmp_path / "csv"))
    assert_same(df, folder, observations.INDICATOR_EXPORT_SQL)
    header = [p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")]
    first_lines = {p.read_text().splitlines()[0] for p in header if p.read_text()}
    assert first_lines == {"series_id,series_name,date,value"}


def test_name_series(spark, folder):
    assert_same(ingest.name_series(spark, folder), folder, ingest.NAME_SERIES_SQL)


def test_select_symbols(spark, folder):
    assert_same(ingest.select_symbols(spark, folder), folder, ingest.SELECT_SYMBOLS_SQL)


def test_select_symbols_ignores_list_case_and_spaces(spark, folder):
    a = ingest.select_symbols(spark, folder).count()
    b = ingest.select_symbols(spark, folder, symbols=[" BTCUSDT ", "EthUsdt", "", "bnbusdt", "solusdt", "ADAUSDT"]).count()
    assert a == b


def test_select_observations(spark, folder):
    assert_same(ingest.select_observations(spark, folder), folder, ingest.SELECT_OBSERVATIONS_SQL)


def test_newest_articles(spark, folder):
    assert_same(ingest.newest_articles(spark, folder), folder, ingest.NEWEST_ARTICLES_SQL)


def test_raw_archive(spark, folder, tmp_path):
    assert_same(ingest.raw_archive(spark, folder, archive_path=str(tmp_path / "a")), folder, ingest.RAW_ARCHIVE_SQL)


def test_published_trades_decode_back(spark, folder, tmp_path):
    """Raw frames -> trade topic -> decoded trades gives the normalised records."""
    from tidemark.sources import topics

    records = ingest.trade_ingest(spark, folder)
    ingest.publish_records(records, "trades_topic", landing_folder=str(tmp_path))
    landed = topics.read_topic(spark, str(tmp_path / "trades_topic"))
    from tidemark.sources import messages

    decoded = messages.decode_trade_messages(landed).select(
        F.col("symbol").alias("key"), "symbol", "price", "quantity", "trade_id", "event_time", "ingestion_time", "source"
    )
    assert decoded.exceptAll(records).count() == 0 and records.exceptAll(decoded).count() == 0
    assert landed.where(F.col("key").isNull()).count() == records.where(F.col("key").isNull()).count()


def test_csv_export_keeps_odd_names(spark, tmp_path):
    from tidemark.sources import observations

    # Names made up for this test.
    names = ["plain", " outer spaces ", "", None, "two\nlines", 'a "quoted", part', "back\\slash", '\\"']
    rows = [(f"S{i}", name, None, None if i % 2 else i / 3) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, "series_id string, series_name string, date date, value double")
    observations.write_indicator_csv(table, str(tmp_path / "csv"))
    assert sorted(map(tuple, observations.read_indicator_csv(spark, str(tmp_path / "csv")).collect())) == rows
