"""How strongly the minute-to-minute price moves of symbols go together.

The sums behind a correlation are matrix products: with one row a minute and one
column a symbol, a product gives the sums of all pairs of symbols at once. Each task
multiplies the matrices of one day and two bands of symbols, and the days are then
added up per pair. No row is made for a pair and a minute, and the size of a matrix
depends on neither the number of trades nor the number of symbols.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_MINUTE, plus_micros

MINIMUM_MINUTES = 10
# Symbols a matrix has at most on average; a day's matrix of 1,000 takes 12 MB.
BAND_SYMBOLS = 1000

SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")
PAIR_SCHEMA = "symbol_a string, symbol_b string, " + ", ".join(f"{name} double" for name in SUMS)


def price_moves(bars: DataFrame) -> DataFrame:
    """The relative price change of each bar since the same symbol's bar exactly a minute earlier."""
    priced = bars.where("symbol is not null and avg_price > 0").select("symbol", "window_start", "avg_price")
    in_order = Window.partitionBy("symbol").orderBy("window_start")
    earlier = F.lag(F.struct("window_start", "avg_price")).over(in_order)
    paired = priced.withColumn("earlier", earlier).where(plus_micros(F.col("earlier.window_start"), MICROS_PER_MINUTE) == F.col("window_start"))
    return paired.select("symbol", "window_start", (F.col("avg_price") / F.col("earlier.avg_price") - 1).alias("move"))


def _matrix(rows: pd.DataFrame, minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols in order, their moves by minute with 0 for missing ones, and 1 where there is a move."""
    symbols, column = np.unique(rows["symbol"].to_numpy(dtype=object), return_inverse=True)
    line = np.searchsorted(minutes, rows["minute"].to_numpy())
    moves, present = np.zeros((2, len(minutes), len(symbols)))
    moves[line, column] = rows["move"].to_numpy()
    present[line, column] = 1.0
    return symbols, moves, present


def pair_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the common minutes of each two symbols, one from each band of the key (day, band, band)."""
    _, low, high = key
    minutes = np.unique(rows["minute"].to_numpy())
    names_a, a, in_a = _matrix(rows[rows["band"] == low], minutes)
    names_b, b, in_b = _matrix(rows[rows["band"] == high], minutes)
    n = in_a.T @ in_b
    wanted = n > 0
    if low == high:
        wanted &= np.tri(len(names_a), k=-1, dtype=bool).T
    i, j = np.nonzero(wanted)
    sums = (n, a.T @ in_b, in_a.T @ b, (a * a).T @ in_b, in_a.T @ (b * b), a.T @ b)
    return pd.DataFrame({"symbol_a": names_a[i], "symbol_b": names_b[j]} | {name: m[i, j] for name, m in zip(SUMS, sums)})


def symbol_correlations(moves: DataFrame, minimum: int = MINIMUM_MINUTES, band_symbols: int = BAND_SYMBOLS) -> DataFrame:
    """The Pearson correlation of each two symbols that both moved in at least ``minimum`` common minutes.

    ``moves`` come from :func:`price_moves` and are read twice, so they are best stored.
    The correlation is NULL where one of the two always moved alike.
    """
    bands = moves.agg(F.count_distinct("symbol")).first()[0] // band_symbols + 1
    band = F.pmod(F.xxhash64("symbol"), F.lit(bands)).cast("int")
    others = F.sequence(F.lit(0), F.lit(bands - 1))
    dealt = moves.select(
        "symbol", "move", F.unix_micros("window_start").alias("minute"), F.to_date("window_start").alias("day"), band.alias("band"),
    ).withColumn("other", F.explode(others))
    groups = dealt.groupBy("day", F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high"))
    by_day = groups.applyInPandas(pair_sums, PAIR_SCHEMA)

    # Symbols of different bands come in any order.
    swapped = F.col("symbol_a") > F.col("symbol_b")
    pair = (F.least("symbol_a", "symbol_b").alias("symbol_a"), F.greatest("symbol_a", "symbol_b").alias("symbol_b"))
    sides = [F.when(swapped, F.col(f"{s}_{y}")).otherwise(F.col(f"{s}_{x}")).alias(f"{s}_{x}") for s in ("sum", "square") for x, y in ("ab", "ba")]
    total = by_day.select(*pair, "n", "product", *sides).groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in SUMS])

    spread_a, spread_b = (F.col("n") * F.col(f"square_{x}") - F.col(f"sum_{x}") * F.col(f"sum_{x}") for x in "ab")
    shared = F.col("n") * F.col("product") - F.col("sum_a") * F.col("sum_b")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.sqrt(spread_a) / F.sqrt(spread_b)))
    return total.where(F.col("n") >= minimum).select(
        "symbol_a", "symbol_b", F.col("n").cast("long").alias("minute_count"),
        F.when((spread_a > 0) & (spread_b > 0), bounded).alias("correlation"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------


def _correlations_sql() -> str:
    from tidemark.operators.bars import TRADE_BARS_SQL

    return f"""
WITH b AS MATERIALIZED (SELECT symbol, window_start, avg_price FROM ({TRADE_BARS_SQL}) x WHERE symbol IS NOT NULL AND avg_price > 0),
r AS MATERIALIZED (
  SELECT b.symbol, b.window_start, b.avg_price / e.avg_price AS ratio
  FROM b JOIN b e ON e.symbol = b.symbol AND e.window_start = b.window_start - INTERVAL 1 MINUTE
)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS minute_count, corr(x.ratio, y.ratio) AS correlation
FROM r x JOIN r y ON x.window_start = y.window_start AND x.symbol < y.symbol
GROUP BY 1, 2 HAVING count(*) >= {MINIMUM_MINUTES}
"""


# Correlations of minute-to-minute price ratios for each two symbols.
SYMBOL_CORRELATIONS_SQL = _correlations_sql()
