"""Enrichment: attach news windows and macro snapshots to trade bars.

A bar starting at t falls in exactly one epoch-aligned five-minute news
window and one UTC day, so "bar start within [window start, window end)" is
an equi-join on the bar's floored bucket. That keeps the joins hash joins
(never a nested loop) and preserves the bar count; bars without news or
macro data keep NULLs (a NULL news_count, not 0).

The right sides are small and bounded by the time span (one row per five
minutes, one per day). No static hint is given: adaptive execution measures
them at run time and broadcasts them when they fit, and otherwise falls back
to a shuffled join on the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_DAY, floor_to
from tidemark.operators.bars import VOLATILITY_THRESHOLD, SENTIMENT_THRESHOLD, breaches
from tidemark.operators.news import NEWS_WINDOW_MICROS
from tidemark.sources.schemas import ENRICHED_COLUMNS


def join_news(bars: DataFrame, windows: DataFrame, window_micros: int = NEWS_WINDOW_MICROS) -> DataFrame:
    """Left-join each bar to the news window containing its start."""
    right = windows.select(
        F.col("window_start").alias("_news_start"),
        "sentiment_score",
        "news_count",
        "sample_headline",
    )
    keyed = bars.withColumn("_news_start", floor_to(F.col("window_start"), window_micros))
    return keyed.join(right, "_news_start", "left").drop("_news_start")


def join_macro(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left-join each bar to the macro snapshot of its UTC day."""
    right = snapshots.select(F.col("window_start").alias("_day_start"), "macro_snapshot")
    keyed = bars.withColumn("_day_start", floor_to(F.col("window_start"), MICROS_PER_DAY))
    return keyed.join(right, "_day_start", "left").drop("_day_start")


def enrich(bars: DataFrame, windows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The 13-column enriched row per (symbol, minute)."""
    return join_macro(join_news(bars, windows), snapshots).select(*ENRICHED_COLUMNS)


def alerts(
    enriched: DataFrame,
    volatility_threshold: float = VOLATILITY_THRESHOLD,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
) -> DataFrame:
    """Rows breaching the volatility or sentiment threshold (both inclusive)."""
    return enriched.where(breaches(volatility_threshold, sentiment_threshold))


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    from tidemark.functions.times import sql_floor
    from tidemark.operators.bars import TRADE_BARS_SQL
    from tidemark.operators.macro import MACRO_SNAPSHOT_SQL
    from tidemark.operators.news import NEWS_WINDOWS_SQL

    joined = f"""
SELECT b.*, n.sentiment_score, n.news_count, n.sample_headline, m.macro_snapshot
FROM ({TRADE_BARS_SQL}) b
LEFT JOIN ({NEWS_WINDOWS_SQL}) n ON {sql_floor('b.window_start', NEWS_WINDOW_MICROS)} = n.window_start
LEFT JOIN ({MACRO_SNAPSHOT_SQL}) m ON {sql_floor('b.window_start', MICROS_PER_DAY)} = m.window_start
"""
    cols = ", ".join(ENRICHED_COLUMNS)
    market = f"SELECT {cols} FROM ({joined}) j"
    alert_rule = (
        f"coalesce(volatility >= {VOLATILITY_THRESHOLD}, false) "
        f"OR coalesce(abs(sentiment_score) >= {SENTIMENT_THRESHOLD}, false)"
    )
    return (
        f"SELECT symbol, window_start, trade_count, volatility, sentiment_score, news_count, sample_headline FROM ({joined}) j",
        f"SELECT symbol, window_start, trade_count, macro_snapshot FROM ({joined}) j",
        market,
        f"SELECT * FROM ({market}) e WHERE {alert_rule}",
        alert_rule,
    )


# Bars with their news window; bars with their day's snapshot; the enriched table; its alerts.
JOIN_NEWS_SQL, JOIN_MACRO_SQL, MARKET_INTELLIGENCE_SQL, MARKET_ALERTS_SQL, ALERT_RULE_SQL = _sqls()
