"""Named jobs over raw feed payloads and landed topics of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import session, tables
from tidemark.operators import macro as macro_ops
from tidemark.plans.queries import decoded_macro, decoded_news, decoded_trades
from tidemark.sources import articles, exchange, messages, observations, quarantine, topics

# The topic that each feed is published to.
TOPICS = {"trades": "trades_topic", "news": "news_topic", "macro": "fred_topic"}


def _classified_frames(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """The frames with their reject reason; rejected ones are added to the quarantine folder ``rejects`` if there is one."""
    rows = exchange.classify_frames(tables.load(spark, folder, "exchange_frames"))
    return quarantine.separate(rows, "trades", "received_at", "frame", rejects) if rejects else rows


def _trades(
    spark: SparkSession,
    folder: str,
    symbols: Sequence[str] = exchange.DEFAULT_SYMBOLS,
    source: str = exchange.DEFAULT_SOURCE,
    rejects: str | None = None,
) -> DataFrame:
    return exchange.select_trade_symbols(exchange.trade_records(_classified_frames(spark, folder, rejects), source), symbols)


def _new_quarantine(spark: SparkSession) -> str:
    return session.work_folder(spark, "quarantine")


def trade_ingest(
    spark: SparkSession,
    folder: str,
    symbols: Sequence[str] = exchange.DEFAULT_SYMBOLS,
    source: str = exchange.DEFAULT_SOURCE,
    landing_folder: str | None = None,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Publish the accepted frames of the configured symbols as trade records keyed by symbol, and read them back.

    Rejected frames go to the quarantine with their reason.
    """
    records = _trades(spark, folder, symbols, source, quarantine_folder or _new_quarantine(spark))
    return _through_topic(records, TOPICS["trades"], landing_folder)


def normalize_trades(spark: SparkSession, folder: str, source: str = exchange.DEFAULT_SOURCE) -> DataFrame:
    """Every accepted exchange frame as a trade record, all symbols."""
    return exchange.trade_records(_classified_frames(spark, folder), source)


def rejected_trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange frames the normaliser rejects, with the first reason that applies."""
    return exchange.rejected_frames(_classified_frames(spark, folder))


def _classified_responses(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    rows = articles.classify_responses(tables.load(spark, folder, "news_responses"))
    return quarantine.separate(rows, "news", "polled_at", "body", rejects) if rejects else rows


def _news(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    return articles.news_records(articles.articles(_classified_responses(spark, folder, rejects)))


def news_ingest(
    spark: SparkSession, folder: str, landing_folder: str | None = None, quarantine_folder: str | None = None
) -> DataFrame:
    """Publish the articles of accepted news responses as records keyed by publisher, and read them back.

    Rejected responses go to the quarantine with their reason.
    """
    return _through_topic(_news(spark, folder, quarantine_folder or _new_quarantine(spark)), TOPICS["news"], landing_folder)


def rejected_news_responses(spark: SparkSession, folder: str) -> DataFrame:
    """News responses rejected whole, with the reason."""
    return articles.rejected_responses(_classified_responses(spark, folder))


def search_articles(
    spark: SparkSession,
    folder: str,
    groups: Sequence[Sequence[str]] = articles.DEFAULT_GROUPS,
    sources: Sequence[str] = articles.DEFAULT_SOURCES,
    language: str = articles.DEFAULT_LANGUAGE,
) -> DataFrame:
    """Articles matching every keyword group from allowed publishers in one language."""
    rows = articles.articles(_classified_responses(spark, folder))
    return articles.search_articles(rows, groups, sources, language)


def _flat_observations(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    rows = observations.classify_responses(tables.load(spark, folder, "macro_responses"))
    if rejects:
        rows = quarantine.separate(rows, "macro", "requested_at", "body", rejects)
    return observations.elements(rows)


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation element of every series response, unfiltered text."""
    return _flat_observations(spark, folder)


def _listed_observations(spark, folder, series, start, rejects=None) -> DataFrame:
    flat = _flat_observations(spark, folder, rejects)
    return observations.listed(flat, tables.load(spark, folder, "series_names"), series, start)


def _macro(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] | None = None,
    start: str = observations.DEFAULT_START,
    source: str = observations.DEFAULT_SOURCE,
    rejects: str | None = None,
) -> DataFrame:
    return observations.macro_records(_listed_observations(spark, folder, series, start, rejects), source)


def macro_ingest(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] | None = None,
    start: str = observations.DEFAULT_START,
    source: str = observations.DEFAULT_SOURCE,
    landing_folder: str | None = None,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Publish named observation records of the listed series from ``start``, missing values dropped, and read them back.

    Responses without observations go to the quarantine with their reason.
    """
    records = _macro(spark, folder, series, start, source, quarantine_folder or _new_quarantine(spark))
    return _through_topic(records, TOPICS["macro"], landing_folder)


def indicator_export(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] | None = None,
    start: str = observations.DEFAULT_START,
    csv_path: str | None = None,
) -> DataFrame:
    """Write the long indicator table as CSV with a header and read it back."""
    path = csv_path or session.work_folder(spark, "indicators")
    rows = observations.indicator_rows(_listed_observations(spark, folder, series, start))
    observations.write_indicator_csv(rows, path)
    return observations.read_indicator_csv(spark, path)


def name_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series id seen in the macro topic or responses, with its display name."""
    from_topic = decoded_macro(spark, folder).where(F.col("series_id").isNotNull()).select("series_id")
    from_responses = tables.load(spark, folder, "macro_responses").select(F.trim(F.col("series_id")).alias("series_id"))
    ids = from_topic.unionByName(from_responses).distinct()
    return macro_ops.name_series(ids, tables.load(spark, folder, "series_names"))


def select_symbols(
    spark: SparkSession, folder: str, symbols: Sequence[str] = exchange.DEFAULT_SYMBOLS
) -> DataFrame:
    """Decoded trades of configured symbols, ignoring case."""
    trades = decoded_trades(spark, folder).select(*messages.TRADE_COLUMNS)
    return exchange.select_trade_symbols(trades, symbols)


def select_observations(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] | None = None,
    start: str = observations.DEFAULT_START,
) -> DataFrame:
    """Decoded macro observations of configured series dated on or after ``start``."""
    macro = decoded_macro(spark, folder).select(*messages.MACRO_COLUMNS)
    names = None if series is not None else tables.load(spark, folder, "series_names")
    return macro_ops.select_observations(macro, start, series, names)


def newest_articles(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` newest distinct articles by publication time."""
    from tidemark.operators.news import first_copy_per_url

    cols = ["url", "title", "description", "source", "published_at", "event_ts"]
    news = decoded_news(spark, folder).where(F.col("event_ts").isNotNull() & F.col("url").isNotNull())
    kept = first_copy_per_url(news, cols)
    return kept.orderBy(F.col("event_ts").desc(), F.col("url").asc()).limit(n)


def raw_archive(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Archive the three landed topics partitioned by feed and day, and read the archive back."""
    from tidemark.sources import archive

    path = archive_path or session.work_folder(spark, "archive")
    rows = None
    for feed, table in (("trades", "trade_messages"), ("news", "news_messages"), ("macro", "macro_messages")):
        part = archive.archive_rows(tables.load(spark, folder, table), feed)
        rows = part if rows is None else rows.unionByName(part)
    archive.write_archive(rows, path)
    return archive.read_archive(spark, path)


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    from tidemark.functions.times import ISO_DATE_PATTERN, sql_utc_date

    listed = ", ".join(f"'{s}'" for s in exchange.DEFAULT_SYMBOLS)
    select_symbols_sql = f"SELECT * FROM ({messages.DECODE_TRADES_SQL}) t WHERE lower(symbol) IN ({listed})"
    select_obs_sql = f"""
SELECT * FROM ({messages.DECODE_MACRO_SQL}) m
WHERE series_id IN (SELECT series_id FROM series_names)
  AND regexp_full_match(date, '{ISO_DATE_PATTERN[1:-2]}') AND TRY_CAST(date AS DATE) >= DATE '{observations.DEFAULT_START}'
"""
    name_sql = f"""
SELECT i.series_id, coalesce(n.series_name, i.series_id) AS series_name FROM (
  SELECT series_id FROM ({messages.DECODE_MACRO_SQL}) m WHERE series_id IS NOT NULL
  UNION SELECT trim(series_id) FROM macro_responses
) i LEFT JOIN series_names n ON i.series_id = n.series_id
"""
    newest_sql = f"""
SELECT url, title, description, source, published_at, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY "timestamp", partition, "offset") AS rn
  FROM (
    SELECT d.*, {messages.sql_iso_instant('published_at')} AS event_ts FROM ({messages.DECODED_NEWS_SQL}) d
  ) x WHERE event_ts IS NOT NULL AND url IS NOT NULL
) k WHERE rn = 1 ORDER BY event_ts DESC, url ASC LIMIT 5
"""
    parts = []
    for feed, table in (("trades", "trade_messages"), ("news", "news_messages"), ("macro", "macro_messages")):
        parts.append(
            f"SELECT '{feed}' AS feed, {sql_utc_date('\"timestamp\"')} AS day, decode(key) AS key, decode(value) AS value, "
            f"partition, \"offset\", \"timestamp\" FROM {table}"
        )
    archive_sql = " UNION ALL ".join(parts)
    return select_symbols_sql, select_obs_sql, name_sql, newest_sql, archive_sql


# Trades of the default symbols; observations of the named series; names of every series seen;
# the five newest distinct articles; the raw archive rows.
SELECT_SYMBOLS_SQL, SELECT_OBSERVATIONS_SQL, NAME_SERIES_SQL, NEWEST_ARTICLES_SQL, RAW_ARCHIVE_SQL = _sqls()


def publish_records(
    records: DataFrame,
    topic: str,
    kafka: dict[str, str] | None = None,
    landing_folder: str | None = None,
) -> None:
    """Publish normalised records as JSON values keyed by their ``key`` column.

    Trade records are keyed by symbol, articles by publisher (or 'unknown')
    and observations by series id, so each topic's partitioning keeps one
    key's messages in order.
    """
    topics.publish(topics.keyed_json(records), topic, kafka, landing_folder)


def _through_topic(records: DataFrame, topic: str, landing_folder: str | None) -> DataFrame:
    """Land records in a topic (a new one unless a folder is given) and decode them from there."""
    spark = records.sparkSession
    target = landing_folder or session.work_folder(spark, "topics")
    publish_records(records, topic, landing_folder=target)
    fields = StructType([f for f in records.schema.fields if f.name != "key"])
    landed = topics.read_topic(spark, f"{target}/{topic}")
    return landed.select(
        F.col("key").cast("string").alias("key"), F.from_json(F.col("value").cast("string"), fields).alias("_r")
    ).select("key", "_r.*")


def publish_feeds(
    spark: SparkSession,
    folder: str,
    symbols: Sequence[str] = exchange.DEFAULT_SYMBOLS,
    series: Sequence[str] | None = None,
    start: str = observations.DEFAULT_START,
    landing_folder: str | None = None,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Normalise the raw captures of all three feeds, publish them to their topics and read the messages back.

    The topics are landed as Parquet folders under ``landing_folder``
    (default: a new folder under the checkpoint root). For a Kafka broker use
    :func:`publish_records` with connection options. Rejected input of all feeds
    goes to one quarantine.
    """
    target = landing_folder or session.work_folder(spark, "topics")
    rejects = quarantine_folder or _new_quarantine(spark)
    feeds = {
        "trades": _trades(spark, folder, symbols, rejects=rejects),
        "news": _news(spark, folder, rejects),
        "macro": _macro(spark, folder, series, start, rejects=rejects),
    }
    for feed, records in feeds.items():
        publish_records(records, TOPICS[feed], landing_folder=target)
    landed = [topics.read_topic(spark, f"{target}/{TOPICS[feed]}") for feed in feeds]
    return landed[0].union(landed[1]).union(landed[2]).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
