"""Flattening polled news search responses into article records.

A response body is accepted when it is a JSON object whose status is 'ok';
other bodies are quarantined with a reason and never fail the job. Each
element of ``articles`` becomes one row, so an article returned by several
polls gives one row per poll (deduplicate by url downstream if needed).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.once import select_once
from tidemark.functions.times import utc_iso_text
from tidemark.sources.payloads import json_record, sql_json_object, sql_utc_iso_text

RESPONSE_SCHEMA = (
    "struct<status: string, articles: array<struct<"
    "source: struct<id: string, name: string>, author: string, title: string, description: string, "
    "url: string, urlToImage: string, publishedAt: string, language: string, content: string>>>"
)

NEWS_RECORD_COLUMNS = ("key", "title", "description", "url", "source", "published_at", "ingestion_time")

# Default article search: every group must match; publishers by id; language.
DEFAULT_GROUPS = (("bitcoin", "ethereum"), ("price", "trading", "market", "volatility"))
DEFAULT_SOURCES = ("reuters", "bloomberg", "cnbc", "cointelegraph", "financial-times")
DEFAULT_LANGUAGE = "en"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the parsed response ``_r``."""
    parsed = json_record(F.col("body"), RESPONSE_SCHEMA)
    with_parsed = select_once(responses, *[F.col(c) for c in responses.columns], parsed.alias("_r"))
    reason = F.when(F.col("_r").isNull(), F.lit("not_json")).when(
        ~F.coalesce(F.col("_r.status") == F.lit("ok"), F.lit(False)), F.lit("status")
    )
    return with_parsed.withColumn("reason", reason)


def rejected_responses(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("polled_at", "body", "reason")


def articles(classified: DataFrame) -> DataFrame:
    """One row per article element of an accepted body, with ``polled_at``."""
    return classified.where(F.col("reason").isNull()).select(
        "polled_at", F.explode(F.col("_r.articles")).alias("a")
    )


def news_records(article_rows: DataFrame) -> DataFrame:
    """Articles as news records keyed by publisher name, or 'unknown'."""
    source = F.col("a.source.name")
    key = F.when(source.isNotNull() & (source != F.lit("")), source).otherwise(F.lit("unknown"))
    return article_rows.select(
        key.alias("key"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        source.alias("source"),
        F.col("a.publishedAt").alias("published_at"),
        utc_iso_text(F.col("polled_at")).alias("ingestion_time"),
    )


def _word_pattern(terms: Sequence[str]) -> str:
    alternatives = "|".join(re.escape(t) for t in terms)
    return rf"(?iu)(^|[^\p{{L}}\p{{N}}])({alternatives})([^\p{{L}}\p{{N}}]|$)"


def matches_groups(text: Column, groups: Sequence[Sequence[str]]) -> Column:
    """Every group has a term occurring in the text as a whole word, ignoring case."""
    cond = F.lit(True)
    for group in groups:
        cond = cond & text.rlike(_word_pattern(group))
    return cond


def search_articles(
    article_rows: DataFrame,
    groups: Sequence[Sequence[str]] = DEFAULT_GROUPS,
    sources: Sequence[str] = DEFAULT_SOURCES,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Articles matching every keyword group, from allowed publisher ids, in one language."""
    # A line break between the fields, so that no term with a space reaches from one into the other.
    text = F.concat(F.coalesce(F.col("a.title"), F.lit("")), F.lit("\n"), F.coalesce(F.col("a.description"), F.lit("")))
    matched = article_rows.where(
        matches_groups(text, groups)
        & F.col("a.source.id").isin(list(sources))
        & (F.col("a.language") == F.lit(language))
    )
    return matched.select(
        "polled_at",
        F.col("a.source.id").alias("source_id"),
        F.col("a.source.name").alias("source"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.language").alias("language"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------


def _elements_sql() -> str:
    return f"""
SELECT polled_at, unnest(CAST(json_extract(o, '$.articles') AS JSON[])) AS a
FROM ({CLASSIFIED_RESPONSES_SQL}) c WHERE reason IS NULL AND json_type(o, '$.articles') = 'ARRAY'
"""


def search_articles_sql(
    groups: Sequence[Sequence[str]] = DEFAULT_GROUPS,
    sources: Sequence[str] = DEFAULT_SOURCES,
    language: str = DEFAULT_LANGUAGE,
) -> str:
    """Reference SQL for an article search with the given parameters."""
    text = "(coalesce(a ->> '$.title', '') || chr(10) || coalesce(a ->> '$.description', ''))"
    conds = []
    for group in groups:
        alts = "|".join(re.escape(t) for t in group)
        conds.append(f"regexp_matches({text}, '(^|[^\\pL\\pN])({alts})([^\\pL\\pN]|$)', 'i')")
    listed = ", ".join(f"'{s}'" for s in sources)
    return f"""
SELECT polled_at, a ->> '$.source.id' AS source_id, a ->> '$.source.name' AS source,
  a ->> '$.title' AS title, a ->> '$.description' AS description, a ->> '$.url' AS url,
  a ->> '$.publishedAt' AS published_at, a ->> '$.language' AS language
FROM ({_elements_sql()}) e
WHERE {' AND '.join(conds)} AND (a ->> '$.source.id') IN ({listed}) AND (a ->> '$.language') = '{language}'
"""


# Responses with their reject reason (NULL when accepted).
CLASSIFIED_RESPONSES_SQL = f"""
SELECT polled_at, body, o,
  CASE WHEN o IS NULL THEN 'not_json'
       WHEN coalesce(json_type(o, '$.status') = 'VARCHAR' AND (o ->> '$.status') = 'ok', false) = false THEN 'status'
  END AS reason
FROM (SELECT polled_at, body, {sql_json_object('body')} AS o FROM news_responses) r
"""

# Article records of accepted responses.
NEWS_INGEST_SQL = f"""
SELECT CASE WHEN coalesce(a ->> '$.source.name', '') <> '' THEN a ->> '$.source.name' ELSE 'unknown' END AS key,
  a ->> '$.title' AS title, a ->> '$.description' AS description, a ->> '$.url' AS url,
  a ->> '$.source.name' AS source, a ->> '$.publishedAt' AS published_at,
  {sql_utc_iso_text('polled_at')} AS ingestion_time
FROM ({_elements_sql()}) e
"""

# Rejected responses with their reason.
REJECTED_NEWS_RESPONSES_SQL = f"SELECT polled_at, body, reason FROM ({CLASSIFIED_RESPONSES_SQL}) c WHERE reason IS NOT NULL"

# The article search with its default parameters.
SEARCH_ARTICLES_SQL = search_articles_sql()
