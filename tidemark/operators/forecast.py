"""Forecasts of each symbol's volatility for the next minute.

A forecast is made when a minute ends, from the trades that had landed by then. It asks
what came next whenever a symbol and the market were about as volatile as they are now.
Volatility comes in calm and wild spells, so such states tell more than one formula for
all of them, and a state never seen before leaves the last volatility as the forecast.

What is known of the states is brought up to date for every hour, from all minutes that
were complete before it. Minutes are added up by state and hour once, and the hours are
then added up in order: no forecast sees its own future, and no minute is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_MINUTE, floor_to, plus_micros, sql_floor
from tidemark.operators.bars import VOLATILITY_THRESHOLD

FORECAST_COLUMNS = ("symbol", "window_start", "last_volatility", "forecast", "alert_chance", "volatility", "learned_from")
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
# How long the last volatility of a symbol says something about its next.
MEMORY_MINUTES = 60
# Volatility below this counts as this, for its logarithm would outweigh all others.
FLOOR = 1e-4
# As many minutes that went on like the last one are added to what each state has seen.
PRIOR_MINUTES = 5


def _volatility(price: Column) -> Column:
    """Deviation of a group's prices over their mean; NULL with fewer than two prices or no positive mean."""
    return F.when(F.avg(price) > 0, F.stddev_samp(price) / F.avg(price))


def _log(volatility: str) -> Column:
    """The logarithm to base 2, NULL for NULL."""
    return F.when(F.col(volatility).isNotNull(), F.log2(F.greatest(F.col(volatility), F.lit(FLOOR))))


def minute_volatility(trades: DataFrame) -> DataFrame:
    """Volatility per symbol and minute: as known when the minute ended, and of all its trades.

    ``settled`` is when the last of the trades had landed, ``seen`` whether any had when the minute ended.
    """
    minute = floor_to(F.col("event_ts"), MICROS_PER_MINUTE)
    in_time = F.col("timestamp") <= plus_micros(minute, MICROS_PER_MINUTE)
    timed = trades.where("event_ts is not null and symbol is not null")
    return timed.groupBy("symbol", minute.alias("minute")).agg(
        _volatility(F.when(in_time, F.col("price"))).alias("known"),
        _volatility(F.col("price")).alias("volatility"),
        F.max("timestamp").alias("settled"),
        F.max(in_time).alias("seen"),
    )


def forecast_rows(minutes: DataFrame) -> DataFrame:
    """One row for each minute that follows one with trades: the state before it, and what came.

    ``own`` and ``market`` are logarithms, ``own_state`` and ``market_state`` their whole steps: volatility
    doubles from one to the next. Symbols without any volatility in the last hour have no row.
    """
    by_symbol = Window.partitionBy("symbol").orderBy(F.unix_micros("minute"))
    recent = by_symbol.rangeBetween((1 - MEMORY_MINUTES) * MICROS_PER_MINUTE, 0)
    rows = minutes.select(
        "symbol", "seen", plus_micros(F.col("minute"), MICROS_PER_MINUTE).alias("window_start"),
        _log("known").alias("now"),
        F.last(_log("known"), ignorenulls=True).over(recent).alias("own"),
        F.lead(F.struct("minute", "volatility", "settled")).over(by_symbol).alias("next"),
    ).where(F.col("seen") & F.col("own").isNotNull())
    market = F.coalesce(F.avg("now").over(Window.partitionBy("window_start")), "own")
    came = F.col("next.minute") == F.col("window_start")
    return rows.select(
        "symbol", "window_start", "own",
        F.floor("own").alias("own_state"), F.floor(market).alias("market_state"),
        F.when(came, F.col("next.volatility")).alias("volatility"),
        F.when(came, F.col("next.settled")).alias("settled"),
    )


def known_states(rows: DataFrame, threshold: float) -> DataFrame:
    """What had followed each state by the start of each hour that has forecasts for it."""
    # A minute counts from the first full hour at which it was over and all its trades had landed.
    complete = F.greatest("settled", plus_micros(F.col("window_start"), MICROS_PER_MINUTE))
    hour = floor_to(plus_micros(complete, MICROS_PER_HOUR - 1), MICROS_PER_HOUR)
    followed = rows.where("volatility is not null").groupBy("own_state", "market_state", hour.alias("hour")).agg(
        F.sum(_log("volatility") - F.col("own")).alias("change"),
        F.count_if(F.col("volatility") >= threshold).alias("alerts"),
        F.count("*").alias("count"),
    )
    asked = rows.select("own_state", "market_state", floor_to(F.col("window_start"), MICROS_PER_HOUR).alias("hour")).distinct()
    so_far = Window.partitionBy("own_state", "market_state").orderBy("hour")
    sums = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ("change", "alerts", "count")]
    return asked.join(followed, ["own_state", "market_state", "hour"], "full").select("own_state", "market_state", "hour", *sums)


def volatility_forecast(rows: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """Forecasts for the ``rows`` of :func:`forecast_rows`, which are read several times and best stored.

    ``alert_chance`` is the chance that the minute reaches the alert threshold. ``volatility`` is
    what came, NULL where the minute had fewer than two prices.
    """
    dated = rows.withColumn("hour", floor_to(F.col("window_start"), MICROS_PER_HOUR))
    known = dated.join(known_states(rows, threshold), ["own_state", "market_state", "hour"])
    last = F.pow(F.lit(2.0), F.col("own"))
    weight = F.col("count") + PRIOR_MINUTES
    return known.withColumns({
        "last_volatility": last,
        "forecast": last * F.pow(F.lit(2.0), F.col("change") / weight),
        "alert_chance": (F.col("alerts") + F.when(last >= threshold, PRIOR_MINUTES).otherwise(0)) / weight,
        "learned_from": F.col("count"),
    }).select(*FORECAST_COLUMNS)


# --- Reference SQL (DuckDB) -------------------------------------------------


def _forecast_sql() -> str:
    from tidemark.sources.messages import DECODED_TRADES_SQL, sql_iso_instant

    def log(value: str) -> str:
        return f"CASE WHEN {value} IS NOT NULL THEN log2(greatest({value}, {FLOOR})) END"

    in_time = "FILTER (WHERE landed <= minute + INTERVAL 1 MINUTE)"
    return f"""
WITH t AS MATERIALIZED (
  SELECT symbol, price, "timestamp" AS landed, {sql_floor('event_ts', MICROS_PER_MINUTE)} AS minute
  FROM (SELECT d.*, {sql_iso_instant('event_time')} AS event_ts FROM ({DECODED_TRADES_SQL}) d) x
  WHERE event_ts IS NOT NULL AND symbol IS NOT NULL
), m AS MATERIALIZED (
  SELECT symbol, minute, count(*) {in_time} > 0 AS seen, max(landed) AS settled,
    CASE WHEN avg(price) {in_time} > 0 THEN stddev_samp(price) {in_time} / avg(price) {in_time} END AS known,
    CASE WHEN avg(price) > 0 THEN stddev_samp(price) / avg(price) END AS volatility
  FROM t GROUP BY symbol, minute
), o AS (
  SELECT m.symbol, m.minute + INTERVAL 1 MINUTE AS window_start, {log('m.known')} AS now, n.volatility, n.settled,
    (SELECT arg_max({log('e.known')}, e.minute) FROM m e WHERE e.symbol = m.symbol AND e.known IS NOT NULL
      AND e.minute <= m.minute AND e.minute > m.minute - INTERVAL {MEMORY_MINUTES} MINUTE) AS own
  FROM m LEFT JOIN m n ON n.symbol = m.symbol AND n.minute = m.minute + INTERVAL 1 MINUTE
  WHERE m.seen
), r AS MATERIALIZED (
  SELECT *, floor(own) AS own_state, floor(coalesce(avg(now) OVER (PARTITION BY window_start), own)) AS market_state,
    date_trunc('hour', window_start) AS hour
  FROM o WHERE own IS NOT NULL
), k AS (
  SELECT a.own_state, a.market_state, a.hour, coalesce(sum({log('b.volatility')} - b.own), 0) AS change,
    count(*) FILTER (WHERE b.volatility >= {VOLATILITY_THRESHOLD}) AS alerts, count(b.volatility) AS learned_from
  FROM (SELECT DISTINCT own_state, market_state, hour FROM r) a
  LEFT JOIN r b ON a.own_state = b.own_state AND a.market_state = b.market_state AND b.volatility IS NOT NULL
    AND b.settled <= a.hour AND b.window_start + INTERVAL 1 MINUTE <= a.hour
  GROUP BY ALL
)
SELECT symbol, window_start, pow(2, own) AS last_volatility,
  pow(2, own + change / (learned_from + {PRIOR_MINUTES})) AS forecast,
  (alerts + CASE WHEN pow(2, own) >= {VOLATILITY_THRESHOLD} THEN {PRIOR_MINUTES} ELSE 0 END) / (learned_from + {PRIOR_MINUTES}) AS alert_chance,
  volatility, learned_from
FROM r JOIN k USING (own_state, market_state, hour)
"""


# Next-minute volatility by what had followed similar minutes.
VOLATILITY_FORECAST_SQL = _forecast_sql()
