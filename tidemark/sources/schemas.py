"""Record schemas of the three feeds and of the enriched table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A trade as the trade topic carries it.
TRADE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("trade_id", LongType()),
        StructField("event_time", StringType()),
        StructField("ingestion_time", StringType()),
        StructField("source", StringType()),
    ]
)

# A news article as the news topic carries it.
NEWS_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("url", StringType()),
        StructField("source", StringType()),
        StructField("published_at", StringType()),
        StructField("ingestion_time", StringType()),
    ]
)

# A macro observation as the macro topic carries it.
MACRO_SCHEMA = StructType(
    [
        StructField("series_id", StringType()),
        StructField("series_name", StringType()),
        StructField("date", StringType()),
        StructField("value", DoubleType()),
        StructField("source", StringType()),
        StructField("ingestion_time", StringType()),
    ]
)

# A landed topic message (the columns a Kafka source delivers).
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# The 13 columns of an enriched row, in output order.
ENRICHED_COLUMNS = (
    "window_start",
    "window_end",
    "symbol",
    "avg_price",
    "min_price",
    "max_price",
    "total_quantity",
    "trade_count",
    "volatility",
    "sentiment_score",
    "news_count",
    "sample_headline",
    "macro_snapshot",
)

# The enriched row as written to the sinks: the 13 columns plus batch stamps.
WRITTEN_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("symbol", StringType()),
        StructField("avg_price", DoubleType()),
        StructField("min_price", DoubleType()),
        StructField("max_price", DoubleType()),
        StructField("total_quantity", DoubleType()),
        StructField("trade_count", LongType()),
        StructField("volatility", DoubleType()),
        StructField("sentiment_score", DoubleType()),
        StructField("news_count", LongType()),
        StructField("sample_headline", StringType()),
        StructField("macro_snapshot", StringType()),
        StructField("batch_id", LongType()),
        StructField("processed_at", TimestampType()),
    ]
)

WRITTEN_COLUMNS = tuple(f.name for f in WRITTEN_SCHEMA.fields)
