"""Rendering enriched rows as keyed messages and cache entries, and batch stamping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps in JSON keep microseconds and print the zone ('Z' for UTC).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Default key prefix and lifetime of cache entries.
CACHE_PREFIX = "crypto:intelligence"
CACHE_TTL_SECONDS = 3600


def _row_json(df: DataFrame, keep_nulls: bool) -> Column:
    options = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)


def alert_messages(alert_rows: DataFrame) -> DataFrame:
    """Keyed alert messages: key 'symbol-window_start', value the row as JSON.

    The key prints window_start as UTC text 'YYYY-MM-DD HH:MM:SS' (a fraction
    only when non-zero); a NULL symbol drops out together with its hyphen.
    NULL columns are left out of the value; macro_snapshot stays a string.
    """
    key = F.concat_ws("-", F.col("symbol"), F.col("window_start").cast("string"))
    return alert_rows.select(key.alias("key"), _row_json(alert_rows, keep_nulls=False).alias("value"))


def cache_entries(latest_rows: DataFrame, prefix: str = CACHE_PREFIX, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Cache entries '{prefix}:{symbol}:latest' holding the row as JSON with NULLs kept."""
    key = F.concat(F.lit(f"{prefix}:"), F.coalesce(F.col("symbol"), F.lit("market")), F.lit(":latest"))
    return latest_rows.select(
        key.alias("key"),
        _row_json(latest_rows, keep_nulls=True).alias("value"),
        F.lit(int(ttl_seconds)).cast("int").alias("ttl_seconds"),
    )


def stamp_batch(rows: DataFrame, batch_id: int, processed_at: dt.datetime | None = None) -> DataFrame:
    """Add ``batch_id`` and one ``processed_at`` shared by every row.

    The time is read once on the driver and added as a literal, so every
    sink of the batch sees the same value even if a task is retried.
    """
    if processed_at is None:
        processed_at = dt.datetime.now(dt.timezone.utc)
    return rows.withColumns(
        {
            "batch_id": F.lit(int(batch_id)).cast("bigint"),
            "processed_at": F.lit(processed_at).cast("timestamp"),
        }
    )
