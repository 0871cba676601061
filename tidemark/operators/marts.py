"""Downstream marts over the enriched lake.

Each mart reads the deduplicated lake (one row per symbol and minute) and
aggregates to one row per (symbol, UTC day). All are hash or sort aggregates with a
map-side partial step, so hot symbols combine before the shuffle; the day's
macro snapshot side is one row per day and is broadcast by its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bars import SENTIMENT_THRESHOLD, VOLATILITY_THRESHOLD, breaches
from tidemark.operators.serving import lake_dedup

# Risk levels: 'high' when a day has this many volatile minutes or a minute this volatile.
HIGH_RISK_VOLATILE_MINUTES = 5
HIGH_RISK_VOLATILITY = 0.05


def _daily(lake: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Deduplicated rows with their day; of the two long text columns only those in ``texts``."""
    columns = [c for c in lake.columns if c not in {"sample_headline", "macro_snapshot"} - {*texts}]
    return lake_dedup(lake, columns).withColumn("day", F.to_date(F.col("window_start")))


def _correlation(x: str, y: str) -> F.Column:
    """Pearson correlation over rows where both are set; NULL when either side is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def _weighted_price() -> F.Column:
    return F.try_divide(
        F.sum(F.col("avg_price") * F.col("trade_count")),
        F.sum(F.when(F.col("avg_price").isNotNull(), F.col("trade_count"))),
    )


def risk_signals(
    lake: DataFrame,
    volatility_threshold: float = VOLATILITY_THRESHOLD,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
) -> DataFrame:
    """Per symbol and day: activity, price range, volatility and alert minutes, with a risk level."""
    rows = _daily(lake)
    volatile = F.coalesce(F.col("volatility") >= F.lit(volatility_threshold), F.lit(False))
    sentiment = F.coalesce(F.abs(F.col("sentiment_score")) >= F.lit(sentiment_threshold), F.lit(False))
    daily = rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("trade_count").alias("trades"),
        F.sum("total_quantity").alias("volume"),
        _weighted_price().alias("mean_price"),
        F.min("min_price").alias("low_price"),
        F.max("max_price").alias("high_price"),
        F.avg("volatility").alias("mean_volatility"),
        F.max("volatility").alias("max_volatility"),
        F.count_if(volatile).alias("volatile_minutes"),
        F.count_if(sentiment).alias("sentiment_alert_minutes"),
        F.count_if(breaches(volatility_threshold, sentiment_threshold)).alias("alert_minutes"),
    )
    range_pct = F.when(
        F.col("mean_price") > 0, (F.col("high_price") - F.col("low_price")) / F.col("mean_price")
    )
    level = (
        F.when(
            (F.col("volatile_minutes") >= F.lit(HIGH_RISK_VOLATILE_MINUTES))
            | F.coalesce(F.col("max_volatility") >= F.lit(HIGH_RISK_VOLATILITY), F.lit(False)),
            F.lit("high"),
        )
        .when(F.col("alert_minutes") > 0, F.lit("elevated"))
        .otherwise(F.lit("normal"))
    )
    return daily.select(
        "day",
        "symbol",
        "minutes",
        "trades",
        "volume",
        "mean_price",
        "low_price",
        "high_price",
        range_pct.alias("range_pct"),
        "mean_volatility",
        "max_volatility",
        "volatile_minutes",
        "sentiment_alert_minutes",
        "alert_minutes",
        level.alias("risk_level"),
    )


def asset_sentiment(lake: DataFrame) -> DataFrame:
    """Per symbol and day: news sentiment seen by the symbol's minutes next to its price move."""
    rows = _daily(lake)
    daily = rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count("sentiment_score").alias("minutes_with_news"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.try_divide(F.sum(F.col("sentiment_score") * F.col("news_count")), F.sum("news_count")).alias(
            "news_weighted_sentiment"
        ),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.count_if(F.col("sentiment_score") > 0).alias("bullish_minutes"),
        F.count_if(F.col("sentiment_score") < 0).alias("bearish_minutes"),
        F.min_by("avg_price", F.when(F.col("avg_price").isNotNull(), F.col("window_start"))).alias("open_price"),
        F.max_by("avg_price", F.when(F.col("avg_price").isNotNull(), F.col("window_start"))).alias("close_price"),
        _correlation("sentiment_score", "avg_price").alias("sentiment_price_corr"),
    )
    change = F.when(F.col("open_price") > 0, F.col("close_price") / F.col("open_price") - F.lit(1.0))
    return daily.select(
        "day",
        "symbol",
        "minutes",
        "minutes_with_news",
        "mean_sentiment",
        "news_weighted_sentiment",
        "min_sentiment",
        "max_sentiment",
        "bullish_minutes",
        "bearish_minutes",
        "open_price",
        "close_price",
        change.alias("price_change_pct"),
        "sentiment_price_corr",
    )


def macro_enriched_prices(lake: DataFrame) -> DataFrame:
    """Per symbol and day: the price summary beside the day's macro readings, a map from series to value.

    The day's snapshot is taken from the most recently written lake row of
    that day that has one; days without a snapshot have NULL readings.
    """
    rows = _daily(lake, ["macro_snapshot"])
    prices = rows.groupBy("symbol", "day").agg(
        _weighted_price().alias("mean_price"),
        F.min("min_price").alias("low_price"),
        F.max("max_price").alias("high_price"),
        F.sum("total_quantity").alias("volume"),
        F.sum("trade_count").alias("trades"),
    )
    snapshot = (
        rows.where(F.col("macro_snapshot").isNotNull())
        .groupBy("day")
        .agg(
            F.max_by(
                "macro_snapshot", F.struct(F.col("batch_id"), F.col("processed_at"), F.col("window_start"))
            ).alias("macro_snapshot")
        )
    )
    values = F.from_json(F.col("macro_snapshot"), "map<string,string>")
    readings = snapshot.select(
        "day", F.transform_values(values, lambda _, text: text.try_cast("double")).alias("macro_readings")
    )
    return prices.join(readings, "day", "left").select(
        "day", "symbol", "mean_price", "low_price", "high_price", "volume", "trades", "macro_readings"
    )


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    from tidemark.functions.times import sql_utc_date
    from tidemark.operators.enrich import ALERT_RULE_SQL
    from tidemark.operators.serving import LAKE_DEDUP_SQL

    daily = f"SELECT *, {sql_utc_date('window_start')} AS day FROM ({LAKE_DEDUP_SQL}) d"
    weighted = "sum(avg_price * trade_count) / sum(CASE WHEN avg_price IS NOT NULL THEN trade_count END)"
    risk = f"""
SELECT day, symbol, minutes, trades, volume, mean_price, low_price, high_price,
  CASE WHEN mean_price > 0 THEN (high_price - low_price) / mean_price END AS range_pct,
  mean_volatility, max_volatility, volatile_minutes, sentiment_alert_minutes, alert_minutes,
  CASE WHEN volatile_minutes >= {HIGH_RISK_VOLATILE_MINUTES} OR coalesce(max_volatility >= {HIGH_RISK_VOLATILITY}, false) THEN 'high'
       WHEN alert_minutes > 0 THEN 'elevated' ELSE 'normal' END AS risk_level
FROM (
  SELECT day, symbol, count(*) AS minutes, sum(trade_count) AS trades, sum(total_quantity) AS volume,
    {weighted} AS mean_price, min(min_price) AS low_price, max(max_price) AS high_price,
    avg(volatility) AS mean_volatility, max(volatility) AS max_volatility,
    count(*) FILTER (WHERE coalesce(volatility >= {VOLATILITY_THRESHOLD}, false)) AS volatile_minutes,
    count(*) FILTER (WHERE coalesce(abs(sentiment_score) >= {SENTIMENT_THRESHOLD}, false)) AS sentiment_alert_minutes,
    count(*) FILTER (WHERE {ALERT_RULE_SQL}) AS alert_minutes
  FROM ({daily}) x GROUP BY day, symbol
) g
"""
    sentiment = f"""
SELECT day, symbol, minutes, minutes_with_news, mean_sentiment, news_weighted_sentiment, min_sentiment, max_sentiment,
  bullish_minutes, bearish_minutes, open_price, close_price,
  CASE WHEN open_price > 0 THEN close_price / open_price - 1.0 END AS price_change_pct, sentiment_price_corr
FROM (
  SELECT day, symbol, count(*) AS minutes, count(sentiment_score) AS minutes_with_news,
    avg(sentiment_score) AS mean_sentiment, sum(sentiment_score * news_count) / sum(news_count) AS news_weighted_sentiment,
    min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
    count(*) FILTER (WHERE sentiment_score > 0) AS bullish_minutes,
    count(*) FILTER (WHERE sentiment_score < 0) AS bearish_minutes,
    arg_min(avg_price, window_start) FILTER (WHERE avg_price IS NOT NULL) AS open_price,
    arg_max(avg_price, window_start) FILTER (WHERE avg_price IS NOT NULL) AS close_price,
    CASE WHEN stddev_pop(sentiment_score) FILTER (WHERE sentiment_score IS NOT NULL AND avg_price IS NOT NULL) > 0
          AND stddev_pop(avg_price) FILTER (WHERE sentiment_score IS NOT NULL AND avg_price IS NOT NULL) > 0
         THEN corr(sentiment_score, avg_price) END AS sentiment_price_corr
  FROM ({daily}) x GROUP BY day, symbol
) g
"""
    prices = f"""
SELECT symbol, day, {weighted} AS mean_price, min(min_price) AS low_price, max(max_price) AS high_price,
  sum(total_quantity) AS volume, sum(trade_count) AS trades
FROM ({daily}) x GROUP BY symbol, day
"""
    snap = f"""
SELECT day, arg_max(macro_snapshot, struct_pack(b := batch_id, p := processed_at, w := window_start)) AS macro_snapshot
FROM ({daily}) x WHERE macro_snapshot IS NOT NULL GROUP BY day
"""
    readings = f"""
SELECT day, map(json_keys(macro_snapshot), list_transform(json_keys(macro_snapshot),
  lambda k: TRY_CAST(json_extract_string(macro_snapshot, '$."' || k || '"') AS DOUBLE))) AS macro_readings
FROM ({snap}) s
"""
    macro_prices = f"""
SELECT p.day, p.symbol, p.mean_price, p.low_price, p.high_price, p.volume, p.trades, r.macro_readings
FROM ({prices}) p LEFT JOIN ({readings}) r ON p.day = r.day
"""
    return risk, sentiment, macro_prices


# Daily risk signals; daily asset sentiment; daily prices with macro readings.
MARKET_RISK_SIGNALS_SQL, ASSET_SENTIMENT_SQL, MACRO_ENRICHED_PRICES_SQL = _sqls()
