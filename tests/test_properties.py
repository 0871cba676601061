"""Plan shape and laws of the enrichment, checked on the landed tables and on generated text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.sentiment import NEGATIVE_TERMS, POSITIVE_TERMS, lexicon_score
from tidemark.plans import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_native_and_equi_joined(spark, folder):
    plan = _plan(queries.market_intelligence(spark, folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan
    assert "HashAggregate" in plan
    assert plan.count("LeftOuter") == 2


def test_trade_bars_decode_once_and_hash_aggregate(spark, folder):
    df = queries.trade_bars(spark, folder)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1
    plan = _plan(df)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_event_time_is_read_once(spark, folder):
    from tidemark.sources import messages

    trades = messages.decode_trade_messages(spark.read.parquet(f"{folder}/trade_messages.parquet"), ("symbol",))
    late = trades.where(F.col("event_ts") < F.col("timestamp"))
    windows = trades.where(F.col("event_ts").isNotNull()).groupBy(F.window("event_ts", "1 minute")).count()
    for df in (late, windows):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 1


def test_joins_preserve_bars_and_match_range_join(spark, folder):
    bars = queries.trade_bars(spark, folder)
    windows = queries.news_windows(spark, folder)
    joined = queries.join_news(spark, folder)
    assert joined.count() == bars.count()
    # Brute-force range join: bar start within [news start, news end).
    b = bars.select("symbol", "window_start")
    w = windows.select(F.col("window_start").alias("ws"), F.col("window_end").alias("we"), "news_count")
    ranged = b.join(w, (b["window_start"] >= w["ws"]) & (b["window_start"] < w["we"]), "left").select(
        "symbol", "window_start", "news_count"
    )
    bucketed = joined.select("symbol", "window_start", "news_count")
    assert ranged.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(ranged).count() == 0


def test_trade_counts_sum_to_timed_rows(spark, folder):
    timed = queries.decode_trades(spark, folder).where(F.col("event_ts").isNotNull()).count()
    assert queries.trade_bars(spark, folder).agg(F.sum("trade_count")).first()[0] == timed


def test_result_does_not_depend_on_partitioning(spark, folder):
    from tidemark.operators import bars
    from tidemark.sources import messages

    raw = spark.read.parquet(f"{folder}/trade_messages.parquet")
    one = bars.trade_bars(messages.decode_trade_messages(raw.coalesce(1)))
    many = bars.trade_bars(messages.decode_trade_messages(raw.repartition(13)))
    cols = ["symbol", "window_start", "trade_count", "min_price", "max_price"]
    assert one.select(cols).exceptAll(many.select(cols)).count() == 0
    assert one.count() == many.count()


def _python_score(text):
    if not text:
        return 0.0
    low = text.lower()
    return float(sum(t in low for t in POSITIVE_TERMS) - sum(t in low for t in NEGATIVE_TERMS))


_words = st.sampled_from(list(POSITIVE_TERMS + NEGATIVE_TERMS) + ["Up", "DOWN", "sell-off", "against", "x", " ", "é", "🙂"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_words, max_size=8).map("".join), min_size=1, max_size=20))
def test_lexicon_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(lexicon_score(F.col("text"))).collect()]
    assert got == [_python_score(t) for t in texts]


def test_serving_plans_aggregate_instead_of_windowing(spark, folder):
    from tidemark.plans import ingest, lake

    for df in (lake.lake_dedup(spark, folder), lake.latest_per_symbol(spark, folder)):
        plan = _plan(df)
        assert "Window" not in plan and "Aggregate" in plan
    for df in (lake.recent_alerts(spark, folder), lake.symbol_history(spark, folder), ingest.newest_articles(spark, folder)):
        assert "TakeOrderedAndProject" in _plan(df)
    history = _plan(lake.symbol_history(spark, folder))
    assert "EqualTo(symbol,BTCUSDT)" in history
