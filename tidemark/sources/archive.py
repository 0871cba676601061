"""Raw message archive: every landed message of the three feeds, partitioned by feed and day.

The archive keeps undecodable and repeated messages exactly as landed (key
and value as UTF-8 text), so any decoding can be replayed later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ("feed", "day", "key", "value", "partition", "offset", "timestamp")
ARCHIVE_SCHEMA = "feed string, day date, key string, value string, partition int, offset bigint, timestamp timestamp"


def archive_rows(messages: DataFrame, feed: str) -> DataFrame:
    """One feed's messages in archive form; ``day`` is the UTC date of the message timestamp."""
    return messages.select(
        F.lit(feed).alias("feed"),
        F.to_date(F.col("timestamp")).alias("day"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def write_archive(rows: DataFrame, path: str) -> None:
    """Append to the archive; rows are rebalanced on (feed, day) so adaptive
    execution splits a heavy day over several tasks and files."""
    (
        rows.select(*ARCHIVE_COLUMNS)
        .hint("rebalance", "feed", "day")
        .write.mode("append")
        .partitionBy("feed", "day")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)
