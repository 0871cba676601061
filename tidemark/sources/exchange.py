"""Normalising raw exchange trade frames into trade records.

A frame is the socket's JSON text ``{"stream", "data": {"s", "p", "q", "t",
"T", ...}}`` with price and quantity as decimal text and T in epoch
milliseconds. ``data`` is read as a string map: 't' (trade id) and 'T'
(trade time) differ only by case, and a map keeps both while quoted and
unquoted numbers arrive alike as text to be checked and cast.

Every frame gets a reject reason or none, so accepted and rejected frames
together account for the whole input and one bad frame never fails a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import INTEGER_TEXT_PATTERN, NUMERIC_TEXT_PATTERN, integer_text, numeric_text
from tidemark.functions.once import select_once
from tidemark.functions.times import utc_iso_text
from tidemark.sources.payloads import json_record, sql_json_object, sql_utc_iso_text

# Symbols the trade feed subscribes to by default.
DEFAULT_SYMBOLS = ("btcusdt", "ethusdt", "bnbusdt", "solusdt", "adausdt")
DEFAULT_SOURCE = "Binance"

REQUIRED_FIELDS = ("s", "p", "q", "t", "T")
TRADE_RECORD_COLUMNS = ("key", "symbol", "price", "quantity", "trade_id", "event_time", "ingestion_time", "source")

# Epoch milliseconds inside the range of a timestamp (years 0001 to 9999).
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def normalize_symbols(symbols: Sequence[str]) -> list[str]:
    """Trim and lower-case configured symbols, dropping blanks."""
    return [s.strip().lower() for s in symbols if s and s.strip()]


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the parsed ``data`` map."""
    parsed = json_record(F.col("frame"), "struct<data: map<string, string>>")
    data = F.col("_data")
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | data.getItem(name).isNull()
    bad_number = ~(
        numeric_text(data.getItem("p"))
        & numeric_text(data.getItem("q"))
        & integer_text(data.getItem("t"))
        & integer_text(data.getItem("T"))
    )
    with_frame = select_once(frames, *[F.col(c) for c in frames.columns], parsed.alias("_frame"))
    with_data = with_frame.select(
        *frames.columns, F.col("_frame.data").alias("_data"), F.col("_frame").isNotNull().alias("_valid")
    )
    reason = (
        F.when(~F.col("_valid"), F.lit("not_json"))
        .when(data.isNull(), F.lit("no_data"))
        .when(missing, F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )
    return with_data.withColumn("reason", reason)


def trade_records(classified: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Accepted frames as trade records (key and symbol are data.s unchanged)."""
    data = F.col("_data")
    millis = data.getItem("T").try_cast("bigint")
    event_ts = F.when(F.abs(millis) <= F.lit(_MAX_EPOCH_MILLIS), F.timestamp_millis(millis))
    return classified.where(F.col("reason").isNull()).select(
        data.getItem("s").alias("key"),
        data.getItem("s").alias("symbol"),
        data.getItem("p").try_cast("double").alias("price"),
        data.getItem("q").try_cast("double").alias("quantity"),
        data.getItem("t").try_cast("bigint").alias("trade_id"),
        utc_iso_text(event_ts).alias("event_time"),
        utc_iso_text(F.col("received_at")).alias("ingestion_time"),
        F.lit(source).alias("source"),
    )


def select_trade_symbols(records: DataFrame, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Records whose lower-cased symbol is configured."""
    return records.where(F.lower(F.col("symbol")).isin(normalize_symbols(symbols)))


def rejected_frames(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("received_at", "frame", "reason")


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    def num(expr):
        return f"coalesce(regexp_full_match({expr}, '{NUMERIC_TEXT_PATTERN[1:-2]}'), false)"

    def integer(expr):
        return f"coalesce(regexp_full_match({expr}, '{INTEGER_TEXT_PATTERN[1:-2]}') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL, false)"

    def field(name):
        return f"(o ->> '$.data.{name}')"

    missing = " OR ".join(f"coalesce(json_type(o, '$.data.{n}'), 'NULL') = 'NULL'" for n in REQUIRED_FIELDS)
    bad = f"NOT ({num(field('p'))} AND {num(field('q'))} AND {integer(field('t'))} AND {integer(field('T'))})"
    classified = f"""
SELECT received_at, frame, o,
  CASE WHEN o IS NULL THEN 'not_json'
       WHEN coalesce(json_type(o, '$.data'), 'NULL') <> 'OBJECT' THEN 'no_data'
       WHEN {missing} THEN 'missing_field'
       WHEN {bad} THEN 'bad_number'
  END AS reason
FROM (SELECT received_at, frame, {sql_json_object('frame')} AS o FROM exchange_frames) f
"""
    millis = f"TRY_CAST({field('T')} AS BIGINT)"
    event = f"CASE WHEN abs({millis}) <= {_MAX_EPOCH_MILLIS} THEN make_timestamp({millis} * 1000) AT TIME ZONE 'UTC' END"
    records = f"""
SELECT {field('s')} AS key, {field('s')} AS symbol,
  TRY_CAST({field('p')} AS DOUBLE) AS price, TRY_CAST({field('q')} AS DOUBLE) AS quantity,
  TRY_CAST({field('t')} AS BIGINT) AS trade_id,
  {sql_utc_iso_text(event)} AS event_time,
  {sql_utc_iso_text('received_at')} AS ingestion_time,
  '{DEFAULT_SOURCE}' AS source
FROM ({classified}) c WHERE reason IS NULL
"""
    listed = ", ".join(f"'{s}'" for s in DEFAULT_SYMBOLS)
    ingest = f"SELECT * FROM ({records}) r WHERE lower(symbol) IN ({listed})"
    rejected = f"SELECT received_at, frame, reason FROM ({classified}) c WHERE reason IS NOT NULL"
    return records, ingest, rejected


# Every accepted frame as a trade record; those of the default symbols; rejected frames with reasons.
NORMALIZE_TRADES_SQL, TRADE_INGEST_SQL, REJECTED_TRADE_FRAMES_SQL = _sqls()
