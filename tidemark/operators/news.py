"""News sentiment scoring and market-wide five-minute news windows.

News carries no symbol, so windows are market-wide. Each window holds the
mean lexicon score, the number of messages (repeated polls included unless
deduplicated) and one non-null title as a sample headline. The sample is the
title of the earliest article in the window (ties by title), which keeps
results reproducible without depending on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sentiment import lexicon_score, lexicon_score_sql, news_text
from tidemark.functions.times import sql_floor, sql_plus

NEWS_WINDOW_MICROS = 5 * 60_000_000
NEWS_WINDOW_COLUMNS = ("window_start", "window_end", "sentiment_score", "news_count", "sample_headline")


def score_news(news: DataFrame) -> DataFrame:
    """Add ``sentiment_score`` computed from title and description."""
    return news.withColumn("sentiment_score", lexicon_score(news_text(F.col("title"), F.col("description"))))


def window_aggregates() -> list:
    return [
        F.avg("sentiment_score").alias("sentiment_score"),
        F.count(F.lit(1)).alias("news_count"),
        F.min_by(
            F.col("title"),
            F.when(F.col("title").isNotNull(), F.struct(F.col("event_ts"), F.col("title"))),
        ).alias("sample_headline"),
    ]


def news_windows(scored: DataFrame, window_micros: int = NEWS_WINDOW_MICROS) -> DataFrame:
    """Epoch-aligned windows over scored news with an event time.

    Messages without an event time form a NULL window that is dropped after
    aggregation, so the JSON decode is not repeated by a pushed-down filter.
    """
    from tidemark.functions.times import floor_to, plus_micros

    keyed = scored.withColumn("window_start", floor_to(F.col("event_ts"), window_micros))
    grouped = keyed.groupBy("window_start").agg(*window_aggregates(), F.count("window_start").alias("_timed"))
    return grouped.where(F.col("_timed") > 0).select(
        "window_start",
        plus_micros(F.col("window_start"), window_micros).alias("window_end"),
        "sentiment_score",
        "news_count",
        "sample_headline",
    )


def first_copy_per_url(news: DataFrame, columns: list[str]) -> DataFrame:
    """Keep one message per non-null url: the earliest landed (timestamp, partition, offset).

    Rows without a url are all kept: each gets a group of its own. It is one
    aggregation over one decode of the input, and a url repeated by every
    poll is reduced map-side before the shuffle.
    """
    order = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    payload = F.struct(*[F.col(c) for c in columns])
    own_group = F.monotonically_increasing_id()
    key = F.when(
        F.col("url").isNotNull(), F.struct(F.col("url").alias("url"), F.lit(None).cast("bigint").alias("row"))
    ).otherwise(F.struct(F.lit(None).cast("string").alias("url"), own_group.alias("row")))
    grouped = news.groupBy(key.alias("_copy_key")).agg(F.min_by(payload, order).alias("kept"))
    return grouped.select("kept.*")


# --- Reference SQL (DuckDB) -------------------------------------------------


def _scored_sql() -> str:
    from tidemark.sources.messages import DECODED_NEWS_SQL, sql_iso_instant

    text = "concat_ws(' ', title, description)"
    return f"""
SELECT partition, "offset", "timestamp", title, url,
  {sql_iso_instant('published_at')} AS event_ts,
  {lexicon_score_sql(text)} AS sentiment_score
FROM ({DECODED_NEWS_SQL}) d
"""


SCORED_NEWS_SQL = _scored_sql()

# Every news message with its lexicon score.
NEWS_SENTIMENT_SQL = f"""
SELECT partition, "offset", title, event_ts, sentiment_score FROM ({SCORED_NEWS_SQL}) s
"""


def windows_sql(scored_sql: str) -> str:
    return f"""
SELECT window_start, {sql_plus('window_start', NEWS_WINDOW_MICROS)} AS window_end,
  sentiment_score, news_count, sample_headline
FROM (
  SELECT {sql_floor('event_ts', NEWS_WINDOW_MICROS)} AS window_start,
    avg(sentiment_score) AS sentiment_score, count(*) AS news_count,
    arg_min(title, struct_pack(t := event_ts, h := title)) FILTER (WHERE title IS NOT NULL) AS sample_headline
  FROM ({scored_sql}) s
  WHERE event_ts IS NOT NULL
  GROUP BY 1
) g
"""


# Market-wide five-minute news windows.
NEWS_WINDOWS_SQL = windows_sql(SCORED_NEWS_SQL)

# First landed copy per url; rows without a url all stay.
DEDUP_SCORED_NEWS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY "timestamp", partition, "offset") AS rn
  FROM ({SCORED_NEWS_SQL}) s WHERE url IS NOT NULL
) k WHERE rn = 1
UNION ALL
SELECT *, 1 AS rn FROM ({SCORED_NEWS_SQL}) s WHERE url IS NULL
"""

# Five-minute news windows counting each url once.
NEWS_WINDOWS_DEDUP_SQL = windows_sql(DEDUP_SCORED_NEWS_SQL)
