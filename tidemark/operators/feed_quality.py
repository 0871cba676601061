"""Daily counts of repeated, malformed, incomplete, untimed and late messages of each feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from tidemark.sources import messages

POSITION = ("topic", "partition", "offset", "timestamp")


def _flagged(decoded: DataFrame, feed: str, used: list[str], delay_micros: int) -> DataFrame:
    """One row of flags per message; ``used`` are the fields that enrichment needs."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in used])
    delay = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return decoded.select(
        F.lit(feed).alias("feed"),
        F.to_date("timestamp").alias("day"),
        F.struct("topic", "partition", "offset").alias("position"),
        (~F.col("is_object")).alias("malformed"),
        (F.col("is_object") & missing).alias("incomplete"),
        (F.col("is_object") & F.col("event_ts").isNull()).alias("untimed"),
        (delay > delay_micros).alias("late"),
    )


def feed_quality(trades: DataFrame, news: DataFrame, macro: DataFrame) -> DataFrame:
    """One row per feed and day, from the landed messages of the three topics.

    Late means that a message landed after its event time by more than the delay
    which the streams allow its feed.
    """
    decoded_trades = messages.decode_trade_messages(trades, ("symbol", "price", "quantity"), POSITION, "is_object")
    decoded_news = messages.decode_news_messages(news, ("title",), POSITION, "is_object")
    decoded_macro = messages.decode_macro_messages(macro, ("series_id", "value"), POSITION, "is_object")
    flags = (
        _flagged(decoded_trades, "trades", ["symbol", "price", "quantity"], 2 * MICROS_PER_MINUTE)
        .unionByName(_flagged(decoded_news, "news", ["title"], 10 * MICROS_PER_MINUTE))
        .unionByName(_flagged(decoded_macro, "macro", ["series_id", "value"], MICROS_PER_DAY))
    )
    return flags.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("message_count"),
        (F.count(F.lit(1)) - F.count_distinct("position")).alias("copy_count"),
        F.count_if("malformed").alias("malformed_count"),
        F.count_if("incomplete").alias("incomplete_count"),
        F.count_if("untimed").alias("untimed_count"),
        F.count_if("late").alias("late_count"),
    )


def _feed_sql(feed: str, table: str, decoded: str, time_field: str, used: list[str], delay: str) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in used)
    event_ts = messages.sql_iso_instant(time_field)
    return f"""
SELECT '{feed}' AS feed, m.day, message_count, copy_count, message_count - objects AS malformed_count,
  incomplete - (message_count - objects) AS incomplete_count, untimed - (message_count - objects) AS untimed_count,
  late AS late_count
FROM (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS message_count,
    count(*) - count(DISTINCT (topic, partition, "offset")) AS copy_count,
    count(o) AS objects
  FROM ({messages.sql_objects(table)}) v GROUP BY 1
) m JOIN (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER ({missing}) AS incomplete,
    count(*) FILTER ({event_ts} IS NULL) AS untimed,
    count(*) FILTER ("timestamp" - {event_ts} > INTERVAL {delay}) AS late
  FROM ({decoded}) d GROUP BY 1
) f ON m.day = f.day
"""


# Quality counts of the three feeds; a malformed message decodes to NULLs and is taken off again.
FEED_QUALITY_SQL = " UNION ALL ".join(
    [
        _feed_sql(
            "trades", "trade_messages", messages.DECODED_TRADES_SQL, "event_time",
            ["symbol", "price", "quantity"], "2 MINUTE",
        ),
        _feed_sql("news", "news_messages", messages.DECODED_NEWS_SQL, "published_at", ["title"], "10 MINUTE"),
        _feed_sql("macro", "macro_messages", messages.DECODED_MACRO_SQL, "ingestion_time", ["series_id", "value"], "1 DAY"),
    ]
)
