"""Flattening macro series responses into observation records.

The series id comes from the request and is landed beside the response
body. A body counts when it is a JSON object with an ``observations`` array;
error and truncated bodies give no rows and never fail the job. Values are
text, '.' marks a missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.once import select_once
from tidemark.functions.times import ISO_DATE_PATTERN, iso_date, utc_iso_text
from tidemark.sources.payloads import json_record, sql_json_object, sql_utc_iso_text

RESPONSE_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"

DEFAULT_START = "2026-01-01"
DEFAULT_SOURCE = "FRED"

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

MACRO_RECORD_COLUMNS = ("key", "series_id", "series_name", "date", "value", "source", "ingestion_time")
INDICATOR_COLUMNS = ("series_id", "series_name", "date", "value")

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty field while reading, as Spark would take an empty text for NULL.
EMPTY_TEXT = "\u0001"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the ``observations`` of the body."""
    parsed = json_record(F.col("body"), RESPONSE_SCHEMA)
    read = select_once(responses, *[F.col(c) for c in responses.columns], parsed.alias("_r"))
    reason = F.when(F.col("_r").isNull(), F.lit("not_json")).when(F.col("_r.observations").isNull(), F.lit("no_observations"))
    return read.select(*responses.columns, F.col("_r.observations").alias("observations"), reason.alias("reason"))


def flatten(responses: DataFrame) -> DataFrame:
    """One row per observation element: series_id as landed, requested_at, date, value_text."""
    return elements(classify_responses(responses))


def elements(classified: DataFrame) -> DataFrame:
    """As ``flatten``, from responses that are classified already."""
    rows = classified.select("series_id", "requested_at", F.explode("observations").alias("o"))
    return rows.select(
        "series_id",
        "requested_at",
        F.col("o.date").alias("date"),
        F.col("o.value").alias("value_text"),
    )


def decimal_value(text_col) -> F.Column:
    """The value as a double when its text is a finite decimal number, else NULL."""
    return F.when(text_col.rlike(DECIMAL_TEXT_PATTERN), text_col.try_cast("double"))


def listed(observations: DataFrame, names: DataFrame, series: Sequence[str] | None, start: str) -> DataFrame:
    """Observations of listed series (trimmed request id) dated on or after ``start``.

    Without a series list, the series dimension decides which ids count.
    Adds ``series_name`` (the display name, else the id) and ``obs_date``.
    """
    trimmed = observations.withColumn("series_id", F.trim(F.col("series_id")))
    dim = names.select(F.col("series_id").alias("_id"), F.col("series_name").alias("_name"))
    if series is None:
        kept = trimmed.join(dim, trimmed["series_id"] == dim["_id"], "inner")
    else:
        ids = [s.strip() for s in series if s and s.strip()]
        kept = trimmed.where(F.col("series_id").isin(ids)).join(dim, F.col("series_id") == dim["_id"], "left")
    dated = kept.withColumn("obs_date", iso_date(F.col("date")))
    return dated.where(F.col("obs_date") >= F.lit(start).cast("date")).withColumn(
        "series_name", F.coalesce(F.col("_name"), F.col("series_id"))
    )


def macro_records(obs: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Listed observations with a decimal value, as records keyed by series id."""
    value = decimal_value(F.col("value_text"))
    return obs.where(value.isNotNull()).select(
        F.col("series_id").alias("key"),
        "series_id",
        "series_name",
        "date",
        value.alias("value"),
        F.lit(source).alias("source"),
        utc_iso_text(F.col("requested_at")).alias("ingestion_time"),
    )


def indicator_rows(obs: DataFrame) -> DataFrame:
    """The long indicator table; non-decimal values are kept as NULL."""
    return obs.select(
        "series_id",
        "series_name",
        F.col("obs_date").alias("date"),
        decimal_value(F.col("value_text")).alias("value"),
    )


def write_indicator_csv(indicators: DataFrame, path: str) -> None:
    """One CSV data set with a header row; fields holding commas, quotes or line breaks are quoted."""
    rows = indicators.select(*INDICATOR_COLUMNS)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_indicator_csv(spark, path: str) -> DataFrame:
    """Read the export back as it was written: outer spaces, line breaks and empty names included."""
    schema = "series_id string, series_name string, date date, value double"
    rows = spark.read.options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY_TEXT).schema(schema).csv(path)
    texts = {c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in ("series_id", "series_name")}
    return rows.withColumns(texts)


# --- Reference SQL (DuckDB) -------------------------------------------------


def _sqls():
    flat = f"""
SELECT series_id, requested_at, e ->> '$.date' AS date, e ->> '$.value' AS value_text
FROM (
  SELECT series_id, requested_at, unnest(CAST(json_extract(o, '$.observations') AS JSON[])) AS e
  FROM (SELECT series_id, requested_at, {sql_json_object('body')} AS o FROM macro_responses) r
  WHERE json_type(o, '$.observations') = 'ARRAY'
) x
"""
    listed_sql = f"""
SELECT trim(f.series_id) AS series_id, requested_at, date, value_text,
  coalesce(n.series_name, trim(f.series_id)) AS series_name,
  CASE WHEN regexp_full_match(date, '{ISO_DATE_PATTERN[1:-2]}') THEN TRY_CAST(date AS DATE) END AS obs_date
FROM ({flat}) f JOIN series_names n ON trim(f.series_id) = n.series_id
"""
    kept = f"SELECT * FROM ({listed_sql}) l WHERE obs_date >= DATE '{DEFAULT_START}'"
    value = f"CASE WHEN regexp_full_match(value_text, '{DECIMAL_TEXT_PATTERN[1:-2]}') THEN TRY_CAST(value_text AS DOUBLE) END"
    records = f"""
SELECT series_id AS key, series_id, series_name, date, {value} AS value, '{DEFAULT_SOURCE}' AS source,
  {sql_utc_iso_text('requested_at')} AS ingestion_time
FROM ({kept}) k WHERE {value} IS NOT NULL
"""
    indicators = f"SELECT series_id, series_name, obs_date AS date, {value} AS value FROM ({kept}) k"
    return flat, records, indicators


# Every observation element; macro records of the listed series; the long indicator table.
FLATTEN_OBSERVATIONS_SQL, MACRO_INGEST_SQL, INDICATOR_EXPORT_SQL = _sqls()
