"""Per-micro-batch completion and fan-out of the enrichment stream.

Each micro-batch of bars-with-news is persisted once, finished with the
macro snapshot of its days (read from the landed macro table), stamped with
the batch id and one processing time, and written to the lake, then to the
relational table (when configured), the alert topic and the cache. Empty
batches are skipped. The lake write replaces a replayed batch id instead of
duplicating it, and a landed alert topic takes each batch once. The relational
table and a Kafka topic are at-least-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import enrich, macro, serving
from tidemark.session import path_exists
from tidemark.sources import jdbc, lake, render, topics
from tidemark.sources.schemas import ENRICHED_COLUMNS

MACRO_LANDED_SCHEMA = (
    "partition int, offset bigint, series_id string, series_name string, date string, value double, "
    "source string, ingestion_time string, event_ts timestamp, day date"
)


def snapshots_for(batch: DataFrame, macro_path: str | None) -> DataFrame | None:
    """Snapshots of the UTC days the batch's bars fall in, from the landed macro table.

    The landed table is partitioned by ingestion day; the batch's days (a
    handful: a micro-batch spans minutes to hours) are listed on the driver
    so the read is pruned to those partitions.
    """
    spark = batch.sparkSession
    if not macro_path or not path_exists(spark, macro_path):
        return None
    days = [r["day"] for r in batch.select(F.to_date(F.col("window_start")).alias("day")).distinct().collect()]
    if not days:
        return None
    landed = spark.read.schema(MACRO_LANDED_SCHEMA).parquet(macro_path).where(F.col("day").isin(days))
    return macro.snapshots(macro.daily_values(landed.drop("day")))


class MarketFanout:
    """The ``foreachBatch`` function of the enrichment stream."""

    def __init__(
        self,
        lake_path: str,
        macro_path: str | None = None,
        jdbc_url: str | None = None,
        jdbc_table: str = jdbc.DEFAULT_TABLE,
        jdbc_properties: Mapping[str, str] | None = None,
        alert_topic: str = "alerts_topic",
        alert_kafka: Mapping[str, str] | None = None,
        alert_folder: str | None = None,
        cache_writer: Callable[[DataFrame], None] | None = None,
        cache_prefix: str = render.CACHE_PREFIX,
        clock: Callable[[], dt.datetime] | None = None,
    ):
        self.lake_path = lake_path
        self.macro_path = macro_path
        self.jdbc_url = jdbc_url
        self.jdbc_table = jdbc_table
        self.jdbc_properties = dict(jdbc_properties or {})
        self.alert_topic = alert_topic
        self.alert_kafka = alert_kafka
        self.alert_folder = alert_folder
        self.cache_writer = cache_writer
        self.cache_prefix = cache_prefix
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def finish(self, batch: DataFrame) -> DataFrame:
        snaps = snapshots_for(batch, self.macro_path)
        if snaps is None:
            return batch.withColumn("macro_snapshot", F.lit(None).cast("string")).select(*ENRICHED_COLUMNS)
        return enrich.join_macro(batch, snaps).select(*ENRICHED_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            stamped = render.stamp_batch(self.finish(batch), batch_id, self.clock())
            stamped.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                lake.write_lake(stamped, self.lake_path)
                if self.jdbc_url:
                    jdbc.append_table(stamped, self.jdbc_url, self.jdbc_table, self.jdbc_properties)
                alert_rows = enrich.alerts(stamped)
                if self.alert_kafka is not None or self.alert_folder is not None:
                    topics.publish(
                        render.alert_messages(alert_rows), self.alert_topic, self.alert_kafka, self.alert_folder,
                        topics.batch_name(batch.sparkSession, batch_id),
                    )
                if self.cache_writer is not None:
                    entries = render.cache_entries(serving.latest_per_symbol(stamped), self.cache_prefix)
                    self.cache_writer(entries)
            finally:
                stamped.unpersist()
        finally:
            batch.unpersist()


def land_macro_stream(macro_messages: DataFrame) -> DataFrame:
    """Decoded macro observations to append to the landed macro table (stateless).

    ``day`` is the UTC ingestion day, the partition column of the landed table.
    """
    from tidemark.sources import messages

    decoded = messages.decode_macro_messages(macro_messages)
    return decoded.select(*messages.MACRO_COLUMNS, F.to_date(F.col("event_ts")).alias("day"))
