"""Rules checked on small rows built here; every row below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.functions.numbers import plain_decimal_text
from tidemark.functions.sentiment import lexicon_score
from tidemark.functions.times import iso_instant, utc_iso_text
from tidemark.operators import bars, enrich, macro, news, serving
from tidemark.plans import ingest
from tidemark.sources import articles, exchange, messages, observations, render
from tidemark.sources.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Text, expected score.
SENTIMENT_CASES = [
    (None, 0.0),
    ("", 0.0),
    ("GAINS", 2.0),
    ("against", 2.0),
    ("losses", -2.0),
    ("up up up", 1.0),
    ("Download update", 0.0),
    ("disapprove", 1.0),
    ("sell-off", 0.0),
    ("Crash risk after selloff", -3.0),
    ("rallies", 0.0),
    ("Bitcoin rallies as ETF approval supported prices", 1.0),
]


def test_lexicon_sentiment(spark):
    df = spark.createDataFrame([(t,) for t, _ in SENTIMENT_CASES], "text string")
    got = [r[0] for r in df.select(lexicon_score(F.col("text"))).collect()]
    assert got == [s for _, s in SENTIMENT_CASES]


def _trades(spark, rows):
    schema = "symbol string, price double, quantity double, event_ts timestamp"
    return spark.createDataFrame(rows, schema)


# Prices in one minute, window sentiment, expected volatility, alert.
BAR_CASES = [
    ([100.0, 102.0, 104.0], None, 0.019608, True),
    ([200.0, 201.0], 1.5, 0.003527, False),
    ([200.0, 201.0], -2.0, 0.003527, True),
    ([100.0], None, None, False),
    ([100.0], 2.0, None, True),
    ([0.0, 0.0], None, 0.0, False),
    ([None], None, 0.0, False),
]


@pytest.mark.parametrize("prices,sentiment,volatility,alert", BAR_CASES)
def test_bar_volatility_and_alert_rule(spark, prices, sentiment, volatility, alert):
    t0 = ts("2031-03-04T00:00:05")
    rows = [("X", p, 1.0, t0 + dt.timedelta(seconds=i)) for i, p in enumerate(prices)]
    bar = bars.trade_bars(_trades(spark, rows)).withColumn("sentiment_score", F.lit(sentiment).cast("double"))
    out = bar.withColumn("alert", bars.breaches()).first()
    assert out["trade_count"] == len(prices)
    if volatility is None:
        assert out["volatility"] is None
    else:
        assert math.isclose(out["volatility"], volatility, abs_tol=1e-6)
    assert out["alert"] is alert


def test_minute_boundaries_and_untimed_trades(spark):
    rows = [
        ("X", 1.0, 1.0, ts("2031-03-04T00:00:59.999")),
        ("X", 2.0, 1.0, ts("2031-03-04T00:01:00")),
        ("X", 3.0, 1.0, None),
        (None, 4.0, 1.0, ts("2031-03-04T00:01:30")),
    ]
    got = bars.trade_bars(_trades(spark, rows)).collect()
    assert sorted((str(r["symbol"]), r["window_start"].minute, r["trade_count"]) for r in got) == [
        ("None", 1, 1),
        ("X", 0, 1),
        ("X", 1, 1),
    ]


def test_news_join_uses_the_bar_start(spark):
    bar_rows = _trades(spark, [("X", 1.0, 1.0, ts("2031-03-04T00:04:10")), ("X", 1.0, 1.0, ts("2031-03-04T00:05:10"))])
    art = spark.createDataFrame(
        [("Gains ahead", None, ts("2031-03-04T00:04:30"))], "title string, description string, event_ts timestamp"
    )
    windows = news.news_windows(news.score_news(art))
    got = enrich.join_news(bars.trade_bars(bar_rows), windows).orderBy("window_start").collect()
    assert got[0]["news_count"] == 1 and got[0]["sentiment_score"] == 2.0
    assert got[1]["news_count"] is None and got[1]["sentiment_score"] is None


def test_macro_pick_first_and_latest(spark):
    rows = spark.createDataFrame(
        [
            ("S1", "2031-01-01", 1.0, ts("2031-03-04T06:00:00")),
            ("S1", "2031-01-02", 2.0, ts("2031-03-04T07:00:00")),
            ("S1", "2031-01-02", None, ts("2031-03-04T05:00:00")),
            (None, "2031-01-03", 9.0, ts("2031-03-04T05:00:00")),
        ],
        "series_id string, date string, value double, event_ts timestamp",
    )
    first = macro.snapshots(macro.daily_values(rows, "first")).first()
    latest = macro.snapshots(macro.daily_values(rows, "latest")).first()
    assert json.loads(first["macro_snapshot"]) == {"S1": "1.0"}
    assert json.loads(latest["macro_snapshot"]) == {"S1": "2.0"}
    assert first["window_end"] - first["window_start"] == dt.timedelta(days=1)


def test_repeated_polls_count_unless_deduplicated(spark):
    t = ts("2031-03-04T00:01:00")
    rows = spark.createDataFrame(
        [
            ("u1", "Up", t, ts("2031-03-04T00:02:00"), 0, 1),
            ("u1", "Up", t, ts("2031-03-04T00:03:00"), 0, 2),
            ("u1", "Up", t, ts("2031-03-04T00:04:00"), 1, 1),
            (None, "Down", t, ts("2031-03-04T00:04:00"), 1, 2),
        ],
        "url string, title string, event_ts timestamp, timestamp timestamp, partition int, offset bigint",
    ).withColumn("description", F.lit(None).cast("string"))
    scored = news.score_news(rows)
    assert news.news_windows(scored).first()["news_count"] == 4
    kept = news.first_copy_per_url(scored, ["url", "title", "event_ts", "sentiment_score"])
    assert news.news_windows(kept).first()["news_count"] == 2


def _messages(spark, values):
    rows = [
        (None, None if v is None else v.encode(), "t", 0, i, ts("2031-03-04T00:00:00")) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_keeps_types_strict(spark):
    values = [
        '{"symbol": "BTCUSDT", "price": 10.5, "quantity": 1, "trade_id": 7, "event_time": "2031-03-04T00:00:01.5Z"}',
        '{"symbol": "BTCUSDT", "price": "10.5", "trade_id": 7.0, "event_time": "2031-03-04 00:00:01"}',
        '{"symbol": "BTCUSDT", "price": 10.5, "event_time": "2031-03-04T02:00:01+02:00", "extra": [1, 2]}',
        '{"symbol": "BTCUSDT", "price": 10',
        "[1, 2, 3]",
        None,
    ]
    got = messages.decode_trade_messages(_messages(spark, values)).orderBy("offset").collect()
    assert got[0]["price"] == 10.5 and got[0]["quantity"] == 1.0 and got[0]["trade_id"] == 7
    assert got[0]["event_ts"] == dt.datetime(2031, 3, 4, 0, 0, 1, 500000)
    assert got[1]["price"] is None and got[1]["trade_id"] is None and got[1]["event_ts"] is None
    assert got[1]["symbol"] == "BTCUSDT"
    assert got[2]["event_ts"] == dt.datetime(2031, 3, 4, 0, 0, 1)
    for row in got[3:]:
        assert all(row[c] is None for c in ("symbol", "price", "quantity", "trade_id", "event_time", "event_ts"))


def test_iso_text_forms(spark):
    df = spark.createDataFrame(
        [(ts("2031-03-04T00:00:01"),), (ts("2031-03-04T00:00:01.120000"),)], "t timestamp"
    )
    assert [r[0] for r in df.select(utc_iso_text(F.col("t"))).collect()] == [
        "2031-03-04T00:00:01+00:00",
        "2031-03-04T00:00:01.120000+00:00",
    ]
    parsed = spark.createDataFrame([("2031-03-04T00:00:01Z",), ("yesterday",), ("",)], "s string")
    assert [r[0] for r in parsed.select(iso_instant(F.col("s"))).collect()] == [dt.datetime(2031, 3, 4, 0, 0, 1), None, None]


def test_iso_fractions_are_cut_to_microseconds(spark):
    texts = [f"2031-03-04T00:00:01.{'123456789'[:n]}{zone}" for n in range(1, 10) for zone in ("Z", "+00:00", "-00:00")]
    parsed = spark.createDataFrame([(t,) for t in texts], "s string").select(iso_instant(F.col("s"))).collect()
    micros = [int("123456789"[: min(n, 6)].ljust(6, "0")) for n in range(1, 10) for _ in range(3)]
    assert [r[0] for r in parsed] == [dt.datetime(2031, 3, 4, 0, 0, 1, m) for m in micros]


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(4.33,), (159321.0,), (25000000.0,), (0.0001,), (-1.5e8,)], "v double")
    assert [r[0] for r in df.select(plain_decimal_text(F.col("v"))).collect()] == [
        "4.33",
        "159321.0",
        "25000000.0",
        "0.0001",
        "-150000000.0",
    ]


def test_frame_rejects(spark):
    frames = [
        '{"data": {"s": "BTCUSDT", "p": "1.5", "q": "2", "t": 1, "T": 1930521603121}}',
        '{"data": {"s": "BTCUSDT", "p": "1.5", "q": "2", "t": "1", "T": "1930521603000"}}',
        '{"data": {"s": "BTCUSDT", "p": "1.5"',
        '{"result": null, "id": 1}',
        '{"data": {"s": "BTCUSDT", "q": "2", "t": 1, "T": 1}}',
        '{"data": {"s": "BTCUSDT", "p": "n/a", "q": "2", "t": 1, "T": 1}}',
        '{"data": {"s": "BTCUSDT", "p": "1.5", "q": "", "t": 1, "T": 1}}',
    ]
    df = spark.createDataFrame([(ts("2031-03-06T00:00:00"), f) for f in frames], "received_at timestamp, frame string")
    classified = exchange.classify_frames(df)
    reasons = [r["reason"] for r in classified.collect()]
    assert reasons == [None, None, "not_json", "no_data", "missing_field", "bad_number", "bad_number"]
    recs = exchange.trade_records(classified).collect()
    assert [r["event_time"] for r in recs] == ["2031-03-06T00:00:03.121000+00:00", "2031-03-06T00:00:03+00:00"]
    assert recs[1]["trade_id"] == 1 and recs[0]["ingestion_time"] == "2031-03-06T00:00:00+00:00"


def test_news_responses_and_unknown_publisher(spark):
    bodies = [
        json.dumps({"status": "ok", "articles": [
            {"source": {"id": None, "name": None}, "title": "A", "url": "u1", "publishedAt": "2031-03-05T00:00:00Z"},
            {"source": {"id": "x", "name": ""}, "title": "B", "url": "u2"},
            {"source": {"id": "x", "name": "Wire"}, "title": "C", "url": "u3"},
        ]}),
        json.dumps({"status": "ok", "articles": []}),
        json.dumps({"status": "error", "code": "rateLimited"}),
        '{"status": "ok", "articles": [{"title"',
    ]
    df = spark.createDataFrame([(ts("2031-03-06T00:00:00"), b) for b in bodies], "polled_at timestamp, body string")
    classified = articles.classify_responses(df)
    assert [r["reason"] for r in classified.collect()] == [None, None, "status", "not_json"]
    keys = [r["key"] for r in articles.news_records(articles.articles(classified)).collect()]
    assert keys == ["unknown", "unknown", "Wire"]


def test_whole_word_search(spark):
    bodies = [json.dumps({"status": "ok", "articles": [
        {"source": {"id": "w", "name": "W"}, "title": "Bitcoin price climbs", "language": "en"},
        {"source": {"id": "w", "name": "W"}, "title": "Bitcoins pricey", "language": "en"},
        {"source": {"id": "w", "name": "W"}, "title": "ETHEREUM", "description": "market-wide rally", "language": "en"},
        {"source": {"id": "v", "name": "V"}, "title": "Bitcoin price", "language": "en"},
        {"source": {"id": "w", "name": "W"}, "title": "Bitcoin price", "language": "fr"},
    ]})]
    df = spark.createDataFrame([(ts("2031-03-06T00:00:00"), b) for b in bodies], "polled_at timestamp, body string")
    rows = articles.articles(articles.classify_responses(df))
    got = [r["title"] for r in articles.search_articles(rows, sources=["w"]).collect()]
    assert got == ["Bitcoin price climbs", "ETHEREUM"]


def test_search_articles_with_present_publishers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sources = ["chainpaper", "ledger-daily", "blockfeed", "tickertape"]
    for language in ("en", "ja"):
        got = ingest.search_articles(spark, folder, sources=sources, language=language)
        assert_same(got, folder, articles.search_articles_sql(sources=sources, language=language))


def test_missing_observation_values(spark):
    bodies = [json.dumps({"observations": [
        {"date": "2031-01-01", "value": "."},
        {"date": "2031-01-02", "value": "4.5"},
        {"date": "2031-01-03", "value": "NaN"},
        {"date": "2030-12-31", "value": "1.0"},
    ]}), '{"error_code": 400}', '{"observations": [{"date"']
    df = spark.createDataFrame(
        [(" S1 ", ts("2031-03-06T00:00:00"), b) for b in bodies], "series_id string, requested_at timestamp, body string"
    )
    names = spark.createDataFrame([("S2", "Two")], "series_id string, series_name string")
    listed = observations.listed(observations.flatten(df), names, ["S1"], "2031-01-01")
    recs = observations.macro_records(listed).collect()
    assert [(r["series_id"], r["series_name"], r["date"], r["value"]) for r in recs] == [("S1", "S1", "2031-01-02", 4.5)]
    table = sorted((str(r["date"]), r["value"]) for r in observations.indicator_rows(listed).collect())
    assert table == [("2031-01-01", None), ("2031-01-02", 4.5), ("2031-01-03", None)]


def _lake_rows(spark, rows):
    schema = (
        "window_start timestamp, symbol string, batch_id bigint, processed_at timestamp, volatility double, "
        "sentiment_score double"
    )
    return spark.createDataFrame(rows, schema)


def test_latest_window_wins_in_either_order(spark):
    older, newer = ts("2031-03-04T00:01:00"), ts("2031-03-04T00:02:00")
    for rows in (
        [(older, "X", 2, ts("2031-03-04T01:00:00"), 0.0, None), (newer, "X", 1, ts("2031-03-04T00:30:00"), 0.0, None)],
        [(newer, "X", 1, ts("2031-03-04T00:30:00"), 0.0, None), (older, "X", 2, ts("2031-03-04T01:00:00"), 0.0, None)],
    ):
        got = serving.latest_per_symbol(_lake_rows(spark, rows)).collect()
        assert len(got) == 1 and got[0]["window_start"] == dt.datetime(2031, 3, 4, 0, 2)


def test_dedup_prefers_latest_batch_then_time(spark):
    t = ts("2031-03-04T00:01:00")
    rows = [
        (t, "X", 1, ts("2031-03-04T00:05:00"), 0.01, None),
        (t, "X", 2, ts("2031-03-04T00:04:00"), 0.02, None),
        (t, "X", 2, ts("2031-03-04T00:06:00"), 0.03, None),
        (t, None, 1, ts("2031-03-04T00:06:00"), 0.04, None),
    ]
    got = sorted((str(r["symbol"]), r["volatility"]) for r in serving.lake_dedup(_lake_rows(spark, rows)).collect())
    assert got == [("None", 0.04), ("X", 0.03)]


def test_alert_key_and_cache_key_forms(spark):
    rows = _lake_rows(
        spark,
        [
            (ts("2031-03-04T00:01:00"), "X", 1, ts("2031-03-04T00:05:00"), 0.02, None),
            (ts("2031-03-04T00:01:00.5"), None, 1, ts("2031-03-04T00:05:00"), None, -2.5),
        ],
    )
    keys = sorted(r["key"] for r in render.alert_messages(rows).collect())
    assert keys == ["2031-03-04 00:01:00.5", "X-2031-03-04 00:01:00"]
    entries = render.cache_entries(rows, "p").collect()
    assert sorted(r["key"] for r in entries) == ["p:X:latest", "p:market:latest"]
    assert all("sentiment_score" in json.loads(r["value"]) for r in entries)


def test_text_fields_only_from_json_strings(spark):
    values = [
        '{"symbol": 123, "price": 1.5, "source": {"a": 1}, "event_time": "2031-03-04T00:00:01Z"}',
        '{"symbol": "ÉTH\\u00e9", "price": 2, "source": "", "event_time": 5}',
    ]
    got = messages.decode_trade_messages(_messages(spark, values)).orderBy("offset").collect()
    assert got[0]["symbol"] is None and got[0]["source"] is None and got[0]["price"] == 1.5
    assert got[0]["event_time"] == "2031-03-04T00:00:01Z"
    assert got[1]["symbol"] == "ÉTHé" and got[1]["source"] == "" and got[1]["event_time"] is None
