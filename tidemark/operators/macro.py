"""Daily macro values and the daily JSON snapshot.

Macro event time is ingestion time, so a day's snapshot holds the values
received that day. The default pick is the earliest-ingested observation per
series and day (ties: oldest date, then smallest value), which is what the
enrichment job uses; ``latest`` picks the newest observation date instead,
so a revised value sent later wins. Picks are min_by/max_by aggregates over
a total order, so the result never depends on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import plain_decimal_text
from tidemark.functions.times import MICROS_PER_DAY, floor_to, iso_date, plus_micros, sql_plus, sql_utc_date

SNAPSHOT_COLUMNS = ("window_start", "window_end", "macro_snapshot")


def daily_values(macro: DataFrame, pick: str = "first") -> DataFrame:
    """One value per (day, series_id); ``pick`` is 'first' or 'latest'.

    Only observations with an event time, a series id and a value count.
    Unusable rows get a NULL ordering key, which min_by/max_by skip, and
    groups without a usable row are dropped after aggregation (a predicate
    on an aggregate, so the JSON decode is not repeated by a pushed filter).
    """
    usable = F.col("event_ts").isNotNull() & F.col("series_id").isNotNull() & F.col("value").isNotNull()
    rows = macro.withColumn("day", F.to_date(F.col("event_ts")))
    if pick == "first":
        order = F.struct(F.col("event_ts"), F.col("date").isNull(), F.col("date"), F.col("value"))
        value = F.min_by(F.col("value"), F.when(usable, order))
    elif pick == "latest":
        value = F.max_by(F.col("value"), F.when(usable, newest_order()))
    else:
        raise ValueError(f"pick must be 'first' or 'latest', not {pick!r}")
    grouped = rows.groupBy("day", "series_id").agg(value.alias("value"), F.count_if(usable).alias("_usable"))
    return grouped.where(F.col("_usable") > 0).select("day", "series_id", "value")


def newest_order() -> Column:
    """What makes an observation newer than another: its date, then its ingestion, then a larger value."""
    return F.struct(F.col("date").isNotNull().alias("dated"), F.col("date"), F.col("event_ts"), F.col("value"))


def snapshots(values: DataFrame) -> DataFrame:
    """Fold each day's (series_id, value) rows into one JSON object, keys ascending.

    Values are written as JSON strings in plain decimal form. A day holds at
    most one entry per configured series, so the collected list is bounded by
    the series catalogue, not by data volume.
    """
    day_start = floor_to(F.col("day").cast("timestamp"), MICROS_PER_DAY)
    return values.groupBy("day").agg(snapshot_json().alias("macro_snapshot")).select(
        day_start.alias("window_start"),
        plus_micros(day_start, MICROS_PER_DAY).alias("window_end"),
        "macro_snapshot",
    )


def snapshot_json() -> Column:
    """Aggregate (series_id, value) rows into one JSON object of values in plain decimal text."""
    entry = F.struct(F.col("series_id").alias("key"), plain_decimal_text(F.col("value")).alias("value"))
    return F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry))))


def select_observations(macro: DataFrame, start: str, series: Sequence[str] | None = None, names: DataFrame | None = None) -> DataFrame:
    """Observations of listed series (exact ids) with a valid 'YYYY-MM-DD' date on or after ``start``.

    The series are a list, or else the ids of the ``names`` dimension (a
    semi-join the planner broadcasts by its measured size).
    """
    if series is not None:
        macro = macro.where(F.col("series_id").isin(list(series)))
    elif names is not None:
        ids = names.select(F.col("series_id").alias("_id"))
        macro = macro.join(ids, macro["series_id"] == ids["_id"], "left_semi")
    else:
        raise ValueError("give series or names")
    date = iso_date(F.col("date"))
    return macro.where(date >= F.lit(start).cast("date"))


def name_series(ids: DataFrame, names: DataFrame) -> DataFrame:
    """Display name per series id, falling back to the id itself.

    ``names`` is the series dimension (one row per configured series); the
    join is left to the planner, which broadcasts it by its measured size.
    """
    dim = names.select(F.col("series_id").alias("_id"), F.col("series_name").alias("_name"))
    joined = ids.join(dim, ids["series_id"] == dim["_id"], "left")
    return joined.select("series_id", F.coalesce(F.col("_name"), F.col("series_id")).alias("series_name"))


# --- Reference SQL (DuckDB) -------------------------------------------------


def _macro_sqls() -> tuple[str, str]:
    from tidemark.sources.messages import DECODED_MACRO_SQL, sql_iso_instant

    landed = f"""
SELECT * FROM (
  SELECT series_id, date, value, "timestamp" AS landed, {sql_iso_instant('ingestion_time')} AS event_ts FROM ({DECODED_MACRO_SQL}) d
) x WHERE event_ts IS NOT NULL AND series_id IS NOT NULL AND value IS NOT NULL
"""
    return landed, f"SELECT *, {sql_utc_date('event_ts')} AS day FROM ({landed}) l"


# Observations that count, with the time their message landed; the same with their ingestion day.
MACRO_USABLE_LANDED_SQL, USABLE_MACRO_SQL = _macro_sqls()

# Earliest-ingested value per series and ingestion day.
MACRO_DAILY_VALUES_SQL = f"""
SELECT day, series_id,
  arg_min(value, struct_pack(e := event_ts, n := date IS NULL, d := date, v := value)) AS value
FROM ({USABLE_MACRO_SQL}) m GROUP BY day, series_id
"""

# Newest-dated value per series and ingestion day.
MACRO_DAILY_LATEST_SQL = f"""
SELECT day, series_id,
  arg_max(value, struct_pack(n := date IS NOT NULL, d := date, e := event_ts, v := value)) AS value
FROM ({USABLE_MACRO_SQL}) m GROUP BY day, series_id
"""


def _snapshot_sql(values_sql: str) -> str:
    day_start = f"CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC'"
    return f"""
SELECT {day_start} AS window_start, {sql_plus(day_start, MICROS_PER_DAY)} AS window_end,
  to_json(map_from_entries(list(struct_pack(k := series_id, v := CAST(value AS VARCHAR)) ORDER BY series_id))) AS macro_snapshot
FROM ({values_sql}) v GROUP BY day
"""


# Daily snapshot JSON objects.
MACRO_SNAPSHOT_SQL = _snapshot_sql(MACRO_DAILY_VALUES_SQL)

# The newest daily snapshot.
CURRENT_MACRO_SNAPSHOT_SQL = f"""
SELECT * FROM ({MACRO_SNAPSHOT_SQL}) s ORDER BY window_start DESC LIMIT 1
"""
