"""Price candles of any length, merged from one pass over the trades.

Trades are first reduced to partial candles of the greatest length that fits into all
intervals. Longer candles are merged from those: counts and sums are added, and the
spread of prices comes from each part's count, mean and squared deviation. That gives
the volatility of the single trades, not a mean over minutes, and loses no digits to
large prices. A candle is merged from a bounded number of parts, however many trades it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import relative_volatility
from tidemark.functions.times import MICROS_PER_MINUTE, floor_to, sql_floor
from tidemark.sources.messages import DECODE_TRADES_SQL

INTERVALS = (5, 60, 1440)
CANDLE_COLUMNS = (
    "interval_minutes", "symbol", "window_start", "open", "high", "low", "close", "volume", "vwap", "trade_count", "volatility",
)


def partial_candles(trades: DataFrame, minutes: int) -> DataFrame:
    """What longer candles are merged from, by symbol and window of ``minutes``."""
    priced = F.col("price").isNotNull()
    place = F.struct("event_ts", "partition", "offset", "price")
    both = priced & F.col("quantity").isNotNull()
    grouped = trades.groupBy(floor_to(F.col("event_ts"), minutes * MICROS_PER_MINUTE).alias("start"), "symbol").agg(
        F.min(F.when(priced, place)).alias("first"),
        F.max(F.when(priced, place)).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("volume"),
        F.sum(F.when(both, F.col("price") * F.col("quantity"))).alias("paid"),
        F.sum(F.when(both, F.col("quantity"))).alias("weight"),
        F.count(F.lit(1)).alias("trade_count"),
        F.count("price").alias("n"),
        F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count("price")).alias("squares"),
    )
    # Trades without an event time form a group of their own, which is dropped here so that no filter reaches the decoding.
    return grouped.where(F.col("start").isNotNull() & (F.col("trade_count") > 0))


def _total(parts: Column, value) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda done, part: done + value(part))


def merged_candles(parts: DataFrame, minutes: int) -> DataFrame:
    """Candles of ``minutes`` from partial ones that fit into them."""
    spread = F.when(F.col("n") > 0, F.struct("n", "mean", "squares"))
    grouped = parts.groupBy(floor_to(F.col("start"), minutes * MICROS_PER_MINUTE).alias("window_start"), "symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("paid").alias("paid"), F.sum("weight").alias("weight"),
        F.sum("trade_count").alias("trade_count"), F.sum("n").alias("n"), F.collect_list(spread).alias("spreads"),
    )
    mean = _total(F.col("spreads"), lambda p: p["n"] * p["mean"]) / F.nullif(F.col("n"), F.lit(0))
    grouped = grouped.withColumn("mean", mean)
    squares = _total(F.col("spreads"), lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    deviation = F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1)))
    return grouped.select(
        F.lit(minutes).alias("interval_minutes"), "symbol", "window_start",
        F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume",
        F.when(F.col("weight") > 0, F.col("paid") / F.col("weight")).alias("vwap"), "trade_count",
        relative_volatility(deviation, F.col("mean")).alias("volatility"),
    )


def price_candles(trades: DataFrame, intervals: Sequence[int] = INTERVALS) -> DataFrame:
    """Candles of each length in ``intervals`` (minutes) per symbol, from decoded trades with their positions."""
    parts = partial_candles(trades, math.gcd(*intervals))
    # Every interval merges the same partial candles, whose shuffle Spark reuses.
    out = None
    for minutes in intervals:
        candles = merged_candles(parts, minutes)
        out = candles if out is None else out.unionByName(candles)
    return out


# --- Reference SQL (DuckDB) -------------------------------------------------


def _candles_sql(minutes: int) -> str:
    place = 'struct_pack(t := event_ts, p := partition, o := "offset")'
    both = "FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL)"
    return f"""
SELECT {minutes} AS interval_minutes, symbol, {sql_floor('event_ts', minutes * MICROS_PER_MINUTE)} AS window_start,
  arg_min(price, {place}) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, {place}) FILTER (WHERE price IS NOT NULL) AS close, sum(quantity) AS volume,
  CASE WHEN sum(quantity) {both} > 0 THEN sum(price * quantity) {both} / sum(quantity) {both} END AS vwap,
  count(*) AS trade_count, CASE WHEN avg(price) > 0 THEN stddev_samp(price) / avg(price) ELSE 0.0 END AS volatility
FROM ({DECODE_TRADES_SQL}) t WHERE event_ts IS NOT NULL GROUP BY 2, 3
"""


# Candles of five minutes, an hour and a day, each from the single trades.
PRICE_CANDLES_SQL = " UNION ALL ".join(_candles_sql(m) for m in INTERVALS)
