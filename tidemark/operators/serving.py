"""Serving views over the enriched lake.

The lake holds retried batches (same batch_id, later processed_at) and
re-emissions after restarts (later batch_id), so reads first reduce it to one
row per (symbol, minute). Picks are max_by aggregates over a total order
rather than row_number windows: the aggregate combines map-side, so a symbol
holding a third of the lake never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bars import SENTIMENT_THRESHOLD, VOLATILITY_THRESHOLD, breaches
from tidemark.sources.schemas import WRITTEN_COLUMNS

ALERT_COLUMNS = ("symbol", "window_start", "volatility", "sentiment_score", "sample_headline")
HISTORY_COLUMNS = ("symbol", "window_start", "avg_price", "volatility", "sentiment_score", "sample_headline")


def _pick(lake: DataFrame, keys: list[str], order: list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The greatest row of each key; ``columns`` keeps the scan and the shuffle to what the caller uses."""
    if columns is not None:
        lake = lake.select(*dict.fromkeys([*keys, *order, *columns]))
    payload = F.struct(*[F.col(c) for c in lake.columns])
    ranked = F.struct(*[F.col(c) for c in order])
    return lake.groupBy(*keys).agg(F.max_by(payload, ranked).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in lake.columns]
    )


def lake_dedup(lake: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (symbol, window_start): greatest batch_id, then latest processed_at."""
    return _pick(lake, ["symbol", "window_start"], ["batch_id", "processed_at"], columns)


def latest_per_symbol(lake: DataFrame) -> DataFrame:
    """One row per symbol: newest window, then greatest batch_id, then latest processed_at.

    An older window arriving later never replaces a newer one.
    """
    return _pick(lake, ["symbol"], ["window_start", "batch_id", "processed_at"])


def symbol_history(lake: DataFrame, symbol: str = "BTCUSDT", n: int = 100) -> DataFrame:
    """A symbol's newest ``n`` deduplicated minutes, newest first.

    The symbol filter is on the grouping key, so it is pushed below the
    deduplication into the scan (and prunes a lake partitioned by symbol).
    """
    one = lake_dedup(lake.where(F.col("symbol") == F.lit(symbol)), HISTORY_COLUMNS)
    return (
        one.orderBy(F.col("window_start").desc())
        .limit(n)
        .select(*HISTORY_COLUMNS)
    )


def lake_alerts(
    lake: DataFrame,
    volatility_threshold: float = VOLATILITY_THRESHOLD,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
) -> DataFrame:
    """Every lake row, copies included, that breaches a threshold."""
    return lake.where(breaches(volatility_threshold, sentiment_threshold))


def recent_alerts(lake: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` deduplicated alert rows across symbols."""
    alerting = lake_alerts(lake_dedup(lake, ALERT_COLUMNS))
    return (
        alerting.orderBy(F.col("window_start").desc(), F.col("symbol").asc_nulls_last())
        .limit(n)
        .select(*ALERT_COLUMNS)
    )


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    from tidemark.operators.enrich import ALERT_RULE_SQL

    cols = ", ".join(WRITTEN_COLUMNS)
    dedup = f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC, processed_at DESC) AS rn
  FROM market_windows
) r WHERE rn = 1
"""
    latest = f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, batch_id DESC, processed_at DESC) AS rn
  FROM market_windows
) r WHERE rn = 1
"""
    history = f"""
SELECT symbol, window_start, avg_price, volatility, sentiment_score, sample_headline
FROM ({dedup}) d WHERE symbol = 'BTCUSDT' ORDER BY window_start DESC LIMIT 100
"""
    alerts = f"SELECT * FROM market_windows WHERE {ALERT_RULE_SQL}"
    recent = f"""
SELECT symbol, window_start, volatility, sentiment_score, sample_headline
FROM ({dedup}) d WHERE {ALERT_RULE_SQL}
ORDER BY window_start DESC, symbol ASC NULLS LAST LIMIT 100
"""
    return dedup, latest, history, alerts, recent


# Deduplicated lake; newest row per symbol; one symbol's history; lake alerts; newest alerts.
LAKE_DEDUP_SQL, LATEST_PER_SYMBOL_SQL, SYMBOL_HISTORY_SQL, LAKE_ALERTS_SQL, RECENT_ALERTS_SQL = _sqls()

# Every lake row as landed (what a write-and-read-back must return).
LAKE_ROWS_SQL = f"SELECT {', '.join(WRITTEN_COLUMNS)} FROM market_windows"
