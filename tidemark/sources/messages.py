"""Decoding landed topic messages into typed feed records.

Each message value is UTF-8 JSON decoded against the feed's record schema
strictly as one JSON object: unknown fields are ignored, absent,
null or mistyped fields become NULL (a price quoted as text is NULL), and a
value that is not a JSON object leaves every decoded column NULL. Text
fields are read as VARIANT and kept only when the JSON value is a string,
because a plain string field would turn a JSON number into its text.
Event time is read from ISO-8601 text with an explicit zone; other text
gives NULL. Decoding is a narrow, per-row projection, so it never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tidemark.functions.once import add_once, select_once
from tidemark.functions.times import ISO_INSTANT_PATTERN, LONG_FRACTION_PATTERN, iso_instant
from tidemark.sources.payloads import json_record
from tidemark.sources.schemas import MACRO_SCHEMA, NEWS_SCHEMA, TRADE_SCHEMA

TRADE_COLUMNS = ("partition", "offset", *TRADE_SCHEMA.fieldNames(), "event_ts")
NEWS_COLUMNS = ("partition", "offset", *NEWS_SCHEMA.fieldNames(), "event_ts")
MACRO_COLUMNS = ("partition", "offset", *MACRO_SCHEMA.fieldNames(), "event_ts")


def _decode(
    messages: DataFrame,
    schema: StructType,
    time_field: str,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    object_flag: str | None = None,
) -> DataFrame:
    """Replace ``key``/``value`` with the decoded fields and ``event_ts``.

    ``fields`` names the record fields to parse and ``keep`` the message
    columns to carry along; parsing is the main cost, so jobs name what they
    use. Both default to all. ``object_flag`` names an extra column that tells
    whether the value is a JSON object.

    Other message columns (partition, offset, timestamp, topic) are kept so
    callers can order, deduplicate or archive by them.
    """
    if fields is not None:
        schema = StructType([f for f in schema.fields if f.name in {*fields, time_field}])
    wire = StructType(
        [StructField(f.name, VariantType()) if f.dataType == StringType() else f for f in schema.fields]
    )
    record = json_record(F.col("value").cast("string"), wire)
    kept = [c for c in messages.columns if c not in ("key", "value") and (keep is None or c in keep)]
    decoded = select_once(messages, *[F.col(c) for c in kept], record.alias("_record"))
    typed = [_typed(F.col("_record").getField(f.name), f.dataType).alias(f.name) for f in schema.fields]
    flag = [F.col("_record").isNotNull().alias(object_flag)] if object_flag else []
    # Jobs filter, floor and window by event time, and each of those would read the text again.
    return add_once(decoded.select(*kept, *flag, *typed), iso_instant(F.col(time_field)).alias("event_ts"))


def _typed(field: Column, data_type) -> Column:
    """A text field only when the JSON value is a string; other fields as parsed."""
    if data_type == StringType():
        return F.when(F.schema_of_variant(field) == F.lit("STRING"), field.cast("string"))
    return field


def decode_trade_messages(
    messages: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    object_flag: str | None = None,
) -> DataFrame:
    """Trade records with ``event_ts`` from ``event_time``."""
    return _decode(messages, TRADE_SCHEMA, "event_time", fields, keep, object_flag)


def decode_news_messages(
    messages: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    object_flag: str | None = None,
) -> DataFrame:
    """Article records with ``event_ts`` from ``published_at``."""
    return _decode(messages, NEWS_SCHEMA, "published_at", fields, keep, object_flag)


def decode_macro_messages(
    messages: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    object_flag: str | None = None,
) -> DataFrame:
    """Observation records with ``event_ts`` from ``ingestion_time``.

    Macro event time is the ingestion time, not the observation date: a
    daily snapshot holds what was received that day.
    """
    return _decode(messages, MACRO_SCHEMA, "ingestion_time", fields, keep, object_flag)


# --- Reference SQL (DuckDB) over the landed tables -------------------------

_JSON_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_JSON_INTEGER = "('BIGINT', 'UBIGINT')"


def _sql_string(field: str) -> str:
    return f"CASE WHEN json_type(o, '$.{field}') = 'VARCHAR' THEN o ->> '$.{field}' END AS {field}"


def _sql_double(field: str) -> str:
    return (
        f"CASE WHEN json_type(o, '$.{field}') IN {_JSON_NUMBER} "
        f"THEN TRY_CAST(o ->> '$.{field}' AS DOUBLE) END AS {field}"
    )


def _sql_bigint(field: str) -> str:
    return (
        f"CASE WHEN json_type(o, '$.{field}') IN {_JSON_INTEGER} "
        f"THEN TRY_CAST(o ->> '$.{field}' AS BIGINT) END AS {field}"
    )


def sql_iso_instant(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{ISO_INSTANT_PATTERN}') "
        f"THEN TRY_CAST(regexp_replace({expr}, '{LONG_FRACTION_PATTERN}', '\\1') AS TIMESTAMPTZ) END"
    )


def sql_objects(table: str) -> str:
    """Reference SQL: the messages, with the text of those that are JSON objects as ``o``."""
    return (
        f"SELECT m.*, CASE WHEN m.value IS NOT NULL AND json_valid(decode(m.value)) "
        f"AND json_type(decode(m.value)) = 'OBJECT' THEN decode(m.value) END AS o FROM {table} m"
    )


# Decoded trades, one row per message.
DECODED_TRADES_SQL = f"""
SELECT partition, "offset",
  {_sql_string('symbol')}, {_sql_double('price')}, {_sql_double('quantity')},
  {_sql_bigint('trade_id')}, {_sql_string('event_time')}, {_sql_string('ingestion_time')},
  {_sql_string('source')},
  "timestamp"
FROM ({sql_objects('trade_messages')}) x
"""

DECODE_TRADES_SQL = f"""
SELECT partition, "offset", symbol, price, quantity, trade_id, event_time, ingestion_time, source,
  {sql_iso_instant('event_time')} AS event_ts
FROM ({DECODED_TRADES_SQL}) d
"""

DECODED_NEWS_SQL = f"""
SELECT partition, "offset", "timestamp",
  {_sql_string('title')}, {_sql_string('description')}, {_sql_string('url')},
  {_sql_string('source')}, {_sql_string('published_at')}, {_sql_string('ingestion_time')}
FROM ({sql_objects('news_messages')}) x
"""

DECODE_NEWS_SQL = f"""
SELECT partition, "offset", title, description, url, source, published_at, ingestion_time,
  {sql_iso_instant('published_at')} AS event_ts
FROM ({DECODED_NEWS_SQL}) d
"""

DECODED_MACRO_SQL = f"""
SELECT partition, "offset", "timestamp",
  {_sql_string('series_id')}, {_sql_string('series_name')}, {_sql_string('date')},
  {_sql_double('value')}, {_sql_string('source')}, {_sql_string('ingestion_time')}
FROM ({sql_objects('macro_messages')}) x
"""

DECODE_MACRO_SQL = f"""
SELECT partition, "offset", series_id, series_name, date, value, source, ingestion_time,
  {sql_iso_instant('ingestion_time')} AS event_ts
FROM ({DECODED_MACRO_SQL}) d
"""
