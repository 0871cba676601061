"""Keeping rejected input, so that it can be inspected, mended and ingested again.

A classified input is written once, with the reason of each rejected row. Both
outputs come from that table: what is accepted goes on to its topic, and what is
rejected is added to the quarantine. No payload is parsed twice, and together the
two hold the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session, tables

# Feed, when the payload was received, the payload as it came, and the first reason against it.
SCHEMA = "feed string, received_at timestamp, payload string, reason string"


def separate(classified: DataFrame, feed: str, received_at: str, payload: str, folder: str) -> DataFrame:
    """Add the rows that have a ``reason`` to the quarantine; returns the classified rows, parsed once."""
    rows = tables.staged(classified, f"classified-{feed}")
    rejected = rows.where(F.col("reason").isNotNull())
    rejected.select(
        F.lit(feed).alias("feed"), F.col(received_at).alias("received_at"), F.col(payload).alias("payload"), "reason"
    ).write.mode("append").partitionBy("feed").parquet(folder)
    return rows


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """All rejected payloads; none if nothing was quarantined yet."""
    session.prepare(spark)
    if not session.path_exists(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(folder).select("feed", "received_at", "payload", "reason")
