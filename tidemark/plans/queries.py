"""Named jobs over a data folder.

Each function takes a SparkSession and the folder holding the landed tables
(``{folder}/{table}.parquet``) and returns the job's result DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables
from tidemark.operators import bars as bar_ops
from tidemark.sources import messages


def decoded_trades(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_trade_messages(tables.load(spark, folder, "trade_messages"))


def decoded_news(spark: SparkSession, folder: str, fields: Sequence[str] | None = None) -> DataFrame:
    return messages.decode_news_messages(tables.load(spark, folder, "news_messages"), fields)


def decoded_macro(spark: SparkSession, folder: str, fields: Sequence[str] | None = None) -> DataFrame:
    return messages.decode_macro_messages(tables.load(spark, folder, "macro_messages"), fields)


def decode_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade topic decoded against the trade schema, with event time."""
    return decoded_trades(spark, folder).select(*messages.TRADE_COLUMNS)


def decode_news(spark: SparkSession, folder: str) -> DataFrame:
    """News topic decoded against the article schema, event time from publication."""
    return decoded_news(spark, folder).select(*messages.NEWS_COLUMNS)


def decode_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Macro topic decoded against the observation schema, event time from ingestion."""
    return decoded_macro(spark, folder).select(*messages.MACRO_COLUMNS)


def trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars per symbol with relative volatility."""
    landed = tables.load(spark, folder, "trade_messages")
    return bar_ops.trade_bars(messages.decode_trade_messages(landed, ("symbol", "price", "quantity"), keep=()))


def volatile_minutes(spark: SparkSession, folder: str, threshold: float = bar_ops.VOLATILITY_THRESHOLD) -> DataFrame:
    """Bars whose relative volatility reaches the alert threshold."""
    return bar_ops.volatile_bars(trade_bars(spark, folder), threshold).select(
        "symbol", "window_start", "trade_count", "avg_price", "volatility"
    )


def news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every news message scored with the lexicon."""
    from tidemark.operators import news as news_ops

    return news_ops.score_news(decoded_news(spark, folder, ("title", "description"))).select(
        "partition", "offset", "title", "event_ts", "sentiment_score"
    )


def news_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide five-minute news windows, every message counted."""
    from tidemark.operators import news as news_ops

    return news_ops.news_windows(news_ops.score_news(decoded_news(spark, folder, ("title", "description"))))


def news_windows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute news windows counting each article url once."""
    from tidemark.operators import news as news_ops

    scored = news_ops.score_news(decoded_news(spark, folder, ("title", "description", "url")))
    kept = news_ops.first_copy_per_url(scored, ["url", "title", "event_ts", "sentiment_score"])
    return news_ops.news_windows(kept)


def macro_daily_values(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest-ingested value per macro series and ingestion day."""
    from tidemark.operators import macro as macro_ops

    return macro_ops.daily_values(decoded_macro(spark, folder, ("series_id", "date", "value")), "first")


def macro_daily_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest-dated value per macro series and ingestion day."""
    from tidemark.operators import macro as macro_ops

    return macro_ops.daily_values(decoded_macro(spark, folder, ("series_id", "date", "value")), "latest")


def macro_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily JSON snapshot of series values."""
    from tidemark.operators import macro as macro_ops

    return macro_ops.snapshots(macro_daily_values(spark, folder))


def current_macro_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest daily macro snapshot (no row when there is none)."""
    return macro_snapshot(spark, folder).orderBy(F.col("window_start").desc()).limit(1)


def join_news(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with the market-wide news window containing its start."""
    from tidemark.operators import enrich

    return enrich.join_news(trade_bars(spark, folder), news_windows(spark, folder)).select(
        "symbol", "window_start", "trade_count", "volatility", "sentiment_score", "news_count", "sample_headline"
    )


def join_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with the macro snapshot of its UTC day."""
    from tidemark.operators import enrich

    return enrich.join_macro(trade_bars(spark, folder), macro_snapshot(spark, folder)).select(
        "symbol", "window_start", "trade_count", "macro_snapshot"
    )


def market_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table: bars, news sentiment and macro snapshot per symbol and minute."""
    from tidemark.operators import enrich

    return enrich.enrich(trade_bars(spark, folder), news_windows(spark, folder), macro_snapshot(spark, folder))


def market_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows breaching the volatility or sentiment threshold."""
    from tidemark.operators import enrich

    return enrich.alerts(market_intelligence(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Successive alert minutes of a symbol joined into one incident."""
    from tidemark.operators import enrich, episodes

    # The alert rule needs no macro data.
    joined = enrich.join_news(trade_bars(spark, folder), news_windows(spark, folder))
    return episodes.alert_episodes(enrich.alerts(joined))


def feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, malformed, incomplete, untimed and late messages per feed and day."""
    from tidemark.operators import feed_quality as quality

    return quality.feed_quality(*[tables.load(spark, folder, f"{n}_messages") for n in ("trade", "news", "macro")])


def market_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per symbol and minute from what had landed by the minute's cut-off."""
    from tidemark.operators import features
    from tidemark.operators import news as news_ops

    landed = {n: tables.load(spark, folder, f"{n}_messages") for n in ("trade", "news", "macro")}
    trades = messages.decode_trade_messages(landed["trade"], ("symbol", "price", "quantity"), keep=("timestamp",))
    news = messages.decode_news_messages(landed["news"], ("title", "description"), keep=("timestamp",))
    macro = messages.decode_macro_messages(landed["macro"], ("series_id", "date", "value"), keep=("timestamp",))
    # Several steps read the minutes, and they are few beside the trades.
    prices = tables.staged(features.price_features(trades), "price-features")
    return features.with_market(prices, news_ops.score_news(news), macro)


def price_candles(spark: SparkSession, folder: str, intervals: Sequence[int] = (5, 60, 1440)) -> DataFrame:
    """Price candles per symbol for charts beyond single minutes; ``intervals`` are in minutes."""
    from tidemark.operators import candles

    landed = tables.load(spark, folder, "trade_messages")
    trades = messages.decode_trade_messages(landed, ("symbol", "price", "quantity"), keep=("partition", "offset"))
    return candles.price_candles(trades, intervals)


def macro_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of each macro observation with the time span in which it was current."""
    from tidemark.operators import revisions

    return revisions.macro_revisions(decoded_macro(spark, folder, ("series_id", "date", "value")))


def news_impact(spark: SparkSession, folder: str, horizon_minutes: int = 15) -> DataFrame:
    """How each symbol's price moved after news articles, by sentiment score."""
    from tidemark.operators import impact
    from tidemark.operators import news as news_ops

    landed = tables.load(spark, folder, "trade_messages")
    trades = messages.decode_trade_messages(landed, ("symbol", "price"), keep=("partition", "offset"))
    scored = news_ops.score_news(decoded_news(spark, folder, ("title", "description", "url")))
    articles = news_ops.first_copy_per_url(scored, ["timestamp", "event_ts", "sentiment_score"]).where("event_ts is not null")
    # Three steps read the prices.
    prices = tables.staged(impact.last_prices(trades), "last-prices")
    return impact.news_impact(prices, articles, horizon_minutes)


def symbol_correlations(spark: SparkSession, folder: str, minimum: int = 10) -> DataFrame:
    """How strongly the minute-to-minute price moves of each two symbols go together."""
    from tidemark.operators import correlations

    moves = tables.staged(correlations.price_moves(trade_bars(spark, folder)), "price-moves")
    return correlations.symbol_correlations(moves, minimum)


def volatility_forecast(spark: SparkSession, folder: str, threshold: float = bar_ops.VOLATILITY_THRESHOLD) -> DataFrame:
    """Each symbol's volatility for the next minute, forecast from what followed similar minutes before."""
    from tidemark.operators import forecast

    landed = tables.load(spark, folder, "trade_messages")
    trades = messages.decode_trade_messages(landed, ("symbol", "price"), keep=("timestamp",))
    rows = tables.staged(forecast.forecast_rows(forecast.minute_volatility(trades)), "forecast-rows")
    return forecast.volatility_forecast(rows, threshold)
