"""Named jobs over the enriched lake (``market_windows``) of a data folder."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session, tables
from tidemark.operators import newest, serving
from tidemark.sources import cache, jdbc, lake, render, topics
from tidemark.sources.schemas import ENRICHED_COLUMNS, WRITTEN_COLUMNS


ALERT_TOPIC = "alerts_topic"


def load_lake(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "market_windows").select(*WRITTEN_COLUMNS)


def lake_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The lake reduced to one row per symbol and minute."""
    return serving.lake_dedup(load_lake(spark, folder))


def latest_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest enriched row of every symbol."""
    return serving.latest_per_symbol(newest.last_days_of_symbols(load_lake(spark, folder)))


def symbol_history(spark: SparkSession, folder: str, symbol: str = "BTCUSDT", n: int = 100) -> DataFrame:
    """One symbol's newest minutes, newest first."""
    return serving.symbol_history(load_lake(spark, folder), symbol, n)


def lake_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows breaching the alert thresholds, copies included."""
    return serving.lake_alerts(load_lake(spark, folder))


def recent_alerts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The newest alerts across symbols."""
    return newest.recent_alerts(load_lake(spark, folder), n)


def alert_messages(spark: SparkSession, folder: str, landing_folder: str | None = None) -> DataFrame:
    """Publish lake alert rows as keyed JSON messages to the alert topic, and read them back."""
    target = landing_folder or session.work_folder(spark, "topics")
    topics.publish(render.alert_messages(lake_alerts(spark, folder)), ALERT_TOPIC, folder=target)
    landed = topics.read_topic(spark, f"{target}/{ALERT_TOPIC}")
    return landed.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def cache_entries(
    spark: SparkSession,
    folder: str,
    prefix: str = render.CACHE_PREFIX,
    client_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """Latest-value cache entries, one per symbol, with a one-hour expiry; set in the cache when a client is given."""
    entries = render.cache_entries(latest_per_symbol(spark, folder), prefix)
    if client_factory is not None:
        cache.write_cache(entries, client_factory)
    return entries


def stamp_batch(
    spark: SparkSession, folder: str, batch_id: int = 1, processed_at: dt.datetime | None = None
) -> DataFrame:
    """The lake's enriched columns re-stamped as one micro-batch."""
    rows = load_lake(spark, folder).select(*ENRICHED_COLUMNS)
    return render.stamp_batch(rows, batch_id, processed_at)


def lake_roundtrip(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Write the lake rows to a fresh Parquet lake in two appends and read it back.

    The appends split the rows by batch_id parity; the lake is partitioned by
    symbol (then batch_id). Without ``lake_path`` a new folder under the
    checkpoint root is used.
    """
    path = lake_path or session.work_folder(spark, "lake")
    rows = load_lake(spark, folder)
    lake.write_lake(rows.where(F.pmod(F.col("batch_id"), F.lit(2)) == 0), path)
    lake.write_lake(rows.where(F.pmod(F.col("batch_id"), F.lit(2)) == 1), path)
    return lake.read_lake(spark, path)


def lake_compaction(
    spark: SparkSession, folder: str, appends: int = 4, rows_per_file: int = 2_000_000, work: str | None = None
) -> DataFrame:
    """Write the lake in several appends, rewrite it into fewer files per symbol, and read it back.

    The lakes lie in ``appended`` and ``compacted`` under ``work``, by default a
    new folder under the checkpoint root.
    """
    work = work or session.work_folder(spark, "lake")
    rows = load_lake(spark, folder)
    share = F.pmod(F.coalesce(F.col("batch_id"), F.lit(0)), F.lit(appends))
    for index in range(appends):
        lake.write_lake(rows.where(share == index), f"{work}/appended")
    lake.compact_lake(spark, f"{work}/appended", f"{work}/compacted", rows_per_file)
    return lake.read_lake(spark, f"{work}/compacted")


def backfill(
    spark: SparkSession, folder: str, lake_path: str, before: dt.datetime | None = None, processed_at: dt.datetime | None = None
) -> DataFrame:
    """Recompute the enriched minutes from all landed messages, put them in place of the lake's, and read the lake.

    A stream leaves out trades that arrive after their minute has closed; here they
    count. While the stream still runs, ``before`` keeps the backfill to minutes that
    it has closed already.
    """
    from tidemark.plans.queries import market_intelligence

    rows = market_intelligence(spark, folder)
    if before is not None:
        rows = rows.where(F.col("window_end") <= F.lit(before).cast("timestamp"))
    lake.replace_minutes(rows, lake_path, processed_at)
    return lake.read_lake(spark, lake_path)


def jdbc_roundtrip(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    table: str = jdbc.DEFAULT_TABLE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append the lake rows to a relational table and read them back.

    Without a URL an embedded in-memory database private to this process is
    used (it must be on the classpath); it is not reachable from elsewhere.
    """
    if url is None:
        url = f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:12]};create=true"
    jdbc.append_table(load_lake(spark, folder), url, table, properties)
    return jdbc.read_table(spark, url, table, properties)


def market_risk_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily risk signals per symbol from the deduplicated lake."""
    from tidemark.operators import marts

    return marts.risk_signals(load_lake(spark, folder))


def asset_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily news sentiment and price move per symbol from the deduplicated lake."""
    from tidemark.operators import marts

    return marts.asset_sentiment(load_lake(spark, folder))


def macro_enriched_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices per symbol beside each macro series reading of the day."""
    from tidemark.operators import marts

    return marts.macro_enriched_prices(load_lake(spark, folder))
