"""One-minute trade bars and relative volatility.

Bars group by (symbol, minute). The aggregate is all fixed-width buffers, so
Spark plans a hash aggregate with a map-side partial step: a symbol that
carries a third of all trades is reduced to one partial row per minute per
input partition before the shuffle, so hot symbols do not skew the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import relative_volatility
from tidemark.functions.times import MICROS_PER_MINUTE, floor_to, plus_micros, sql_floor, sql_plus

BAR_COLUMNS = (
    "window_start",
    "window_end",
    "symbol",
    "avg_price",
    "min_price",
    "max_price",
    "price_stddev",
    "total_quantity",
    "trade_count",
    "volatility",
)

# Alert thresholds: relative volatility and absolute mean news sentiment.
VOLATILITY_THRESHOLD = 0.015
SENTIMENT_THRESHOLD = 2.0


def bar_aggregates() -> list:
    return [
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_samp("price").alias("price_stddev"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def finish_bars(grouped: DataFrame) -> DataFrame:
    """Add window_end and volatility to aggregated (window_start, symbol) rows."""
    return grouped.select(
        "window_start",
        plus_micros(F.col("window_start"), MICROS_PER_MINUTE).alias("window_end"),
        "symbol",
        "avg_price",
        "min_price",
        "max_price",
        "price_stddev",
        "total_quantity",
        "trade_count",
        relative_volatility(F.col("price_stddev"), F.col("avg_price")).alias("volatility"),
    )


def trade_bars(trades: DataFrame) -> DataFrame:
    """Bars over decoded trades; trades without an event time are ignored.

    Trades without an event time fall into a NULL-minute group that is
    dropped after aggregation by a predicate on an aggregate (a row filter on
    event_ts would be pushed into the JSON decode and parse every message
    twice).
    """
    keyed = trades.select(
        floor_to(F.col("event_ts"), MICROS_PER_MINUTE).alias("window_start"),
        "symbol",
        "price",
        "quantity",
    )
    grouped = keyed.groupBy("window_start", "symbol").agg(
        *bar_aggregates(), F.count("window_start").alias("_timed")
    )
    return finish_bars(grouped.where(F.col("_timed") > 0))


def volatile_bars(bars: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """Bars whose volatility reaches the threshold (inclusive); NULL never does."""
    return bars.where(F.col("volatility") >= F.lit(threshold))


def breaches(
    volatility_threshold: float = VOLATILITY_THRESHOLD,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
):
    """The alert rule: volatility or absolute sentiment at or over its threshold.

    Three-valued: a NULL side is not a breach, but the other side still can be.
    """
    return F.coalesce(F.col("volatility") >= F.lit(volatility_threshold), F.lit(False)) | F.coalesce(
        F.abs(F.col("sentiment_score")) >= F.lit(sentiment_threshold), F.lit(False)
    )


def bars_sql(trades_sql: str) -> str:
    """Reference SQL for bars over a decoded-trades query."""
    return f"""
SELECT window_start, {sql_plus('window_start', MICROS_PER_MINUTE)} AS window_end, symbol,
  avg_price, min_price, max_price, price_stddev, total_quantity, trade_count,
  CASE WHEN avg_price > 0 THEN price_stddev / avg_price ELSE 0.0 END AS volatility
FROM (
  SELECT {sql_floor('event_ts', MICROS_PER_MINUTE)} AS window_start, symbol,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    stddev_samp(price) AS price_stddev, sum(quantity) AS total_quantity, count(*) AS trade_count
  FROM ({trades_sql}) t
  WHERE event_ts IS NOT NULL
  GROUP BY 1, 2
) g
"""


def _trade_bars_sql() -> str:
    from tidemark.sources.messages import DECODE_TRADES_SQL

    return bars_sql(DECODE_TRADES_SQL)


# Bars over the landed trade topic.
TRADE_BARS_SQL = _trade_bars_sql()

# Bars whose volatility reaches 0.015.
VOLATILE_MINUTES_SQL = f"""
SELECT symbol, window_start, trade_count, avg_price, volatility
FROM ({TRADE_BARS_SQL}) b
WHERE volatility >= {VOLATILITY_THRESHOLD}
"""
