"""Every revision of each macro observation, with the time span in which it was current.

The feeds send an observation again on every run, mostly unchanged. A version begins
where the value differs from the one before, so what was known at any past time can
be read back without the feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.macro import USABLE_MACRO_SQL

REVISION_COLUMNS = ("series_id", "date", "version", "value", "valid_from", "valid_to")


def macro_revisions(observations: DataFrame) -> DataFrame:
    """One row per version of a (series_id, date); ``valid_to`` is NULL for the current one.

    Of values ingested at the same time the greatest counts. Copies and the order of
    the rows change nothing.
    """
    usable = F.col("value").isNotNull() & F.col("date").isNotNull() & F.col("series_id").isNotNull() & F.col("event_ts").isNotNull()
    # The value is dropped with its group, so that no filter reaches the decoding.
    sent = observations.groupBy("series_id", "date", F.col("event_ts").alias("valid_from")).agg(F.max(F.when(usable, F.col("value"))).alias("value"))
    sent = sent.where(F.col("value").isNotNull())
    in_order = Window.partitionBy("series_id", "date").orderBy("valid_from")
    before = sent.withColumn("before", F.lag("value").over(in_order))
    versions = before.where(F.col("before").isNull() | (F.col("before") != F.col("value")))
    return versions.select(
        "series_id", "date", F.row_number().over(in_order).cast("long").alias("version"), "value", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def known_at(revisions: DataFrame, time: dt.datetime) -> DataFrame:
    """The versions that were current at ``time``: one for each observation ingested by then."""
    then = F.lit(time).cast("timestamp")
    return revisions.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))


# --- Reference SQL (DuckDB) -------------------------------------------------

# Versions of each observation in the macro topic.
MACRO_REVISIONS_SQL = f"""
SELECT series_id, date, row_number() OVER w AS version, value, event_ts AS valid_from, lead(event_ts) OVER w AS valid_to
FROM (
  SELECT *, lag(value) OVER (PARTITION BY series_id, date ORDER BY event_ts) AS before
  FROM (SELECT series_id, date, event_ts, max(value) AS value FROM ({USABLE_MACRO_SQL}) m WHERE date IS NOT NULL GROUP BY ALL) g
) c WHERE before IS NULL OR before <> value
WINDOW w AS (PARTITION BY series_id, date ORDER BY event_ts)
"""
