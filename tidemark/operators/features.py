"""Feature rows for model training that know only what had landed in time.

A row describes one minute of one symbol as it could be known at the minute's
cut-off, some time after the minute ended. Messages that landed later change no
feature, so a model trained on these rows sees in a backtest what it will see live.
The one column that looks ahead is the label, ``next_ratio``.

News and macro data belong to the whole market, so they are worked out once for
each cut-off and joined on it. Every join is on equal minutes or days; no row is
compared with all of another feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, floor_to, plus_micros, sql_floor
from tidemark.operators import bars, macro

FEATURE_COLUMNS = (
    "symbol", "window_start", "avg_price", "volatility", "trade_count",
    "previous_ratio", "sentiment_score", "news_count", "macro_snapshot", "next_ratio",
)
# How long after its end a minute is cut off, and how far back news counts then.
CUT_OFF_MINUTES = 2
NEWS_MINUTES = 5


def cut_off(minute: Column, minutes: int = CUT_OFF_MINUTES) -> Column:
    """The cut-off of the minute that starts then."""
    return plus_micros(minute, (1 + minutes) * MICROS_PER_MINUTE)


def first_minute_after(landed: Column) -> Column:
    """The first full minute at which a message had landed."""
    return floor_to(plus_micros(landed, MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE)


def timely_trades(trades: DataFrame, minutes: int = CUT_OFF_MINUTES) -> DataFrame:
    """Trades that had landed by the cut-off of their own minute."""
    return trades.where(F.col("timestamp") <= cut_off(floor_to(F.col("event_ts"), MICROS_PER_MINUTE), minutes))


def recent_news(scored: DataFrame, minutes: int = NEWS_MINUTES) -> DataFrame:
    """Mean sentiment and number of the articles that landed in the minutes up to each cut-off.

    Articles are added up by the minute they landed in before they count for several cut-offs.
    """
    landed = scored.where(F.col("event_ts").isNotNull()).groupBy(first_minute_after(F.col("timestamp")).alias("first"))
    by_minute = landed.agg(F.sum("sentiment_score").alias("total"), F.count("*").alias("articles"))
    reached = F.explode(F.transform(F.sequence(F.lit(0), F.lit(minutes - 1)), lambda k: F.timestamp_micros(F.unix_micros("first") + k * MICROS_PER_MINUTE)))
    spread = by_minute.select(reached.alias("cut_off"), "total", "articles")
    return spread.groupBy("cut_off").agg(
        (F.sum("total") / F.sum("articles")).alias("sentiment_score"), F.sum("articles").alias("news_count")
    )


def current_values(observations: DataFrame) -> DataFrame:
    """The newest value of each series by landing minute: series_id, value, since, until (NULL for the last).

    One row for each minute in which a newer observation landed.
    """
    usable = observations.where("event_ts is not null and series_id is not null and value is not null")
    newest = usable.groupBy("series_id", first_minute_after(F.col("timestamp")).alias("since")).agg(F.max(macro.newest_order()).alias("newest"))
    so_far = Window.partitionBy("series_id").orderBy("since")
    best = newest.withColumn("best", F.max("newest").over(so_far)).withColumn("before", F.lag("best").over(so_far))
    changed = best.where(F.col("before").isNull() | (F.col("best") > F.col("before")))
    return changed.select("series_id", F.col("best.value").alias("value"), "since", F.lead("since").over(so_far).alias("until"))


def known_macro(observations: DataFrame, cut_offs: DataFrame) -> DataFrame:
    """The macro snapshot known at each of the ``cut_offs`` that had any.

    Snapshots are built only for the minutes at which one of the cut-offs finds a
    new state. Values and minutes meet by day: a value is repeated for each day it
    was current on, within the days that the cut-offs span.
    """
    current = current_values(observations)
    first_day, last_day = (cut_offs.agg(F.to_date(end("cut_off"))).scalar() for end in (F.min, F.max))
    # ``least`` passes over the missing end of a value that is still current.
    dated = current.withColumns({"first": F.greatest(F.to_date("since"), first_day), "last": F.least(F.to_date("until"), last_day)})
    by_day = dated.where("first <= last").withColumn("day", F.explode(F.sequence("first", "last")))

    changes = by_day.groupBy("day").agg(F.array_sort(F.collect_set(F.greatest("since", F.col("day").cast("timestamp")))).alias("changes"))
    dated = cut_offs.withColumn("day", F.to_date("cut_off")).join(changes, "day")
    dated = dated.withColumn("at", F.array_max(F.filter("changes", lambda c: c <= F.col("cut_off")))).where("at is not null")
    needed = dated.select("day", "at").distinct()
    held = by_day.join(needed, "day").where((F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    states = held.groupBy("at").agg(macro.snapshot_json().alias("macro_snapshot"))
    return dated.select("cut_off", "at").join(states, "at").select("cut_off", "macro_snapshot")


def price_features(trades: DataFrame) -> DataFrame:
    """One row per symbol and minute with a positive mean price, and its cut-off.

    Price ratios run over a symbol's rows in order. A symbol has one row a minute at
    most, however many trades it had.
    """
    rows = bars.trade_bars(timely_trades(trades)).where(F.col("symbol").isNotNull() & (F.col("avg_price") > 0))
    in_order = Window.partitionBy("symbol").orderBy("window_start")
    return rows.select(
        "symbol", "window_start", "avg_price", "volatility", "trade_count",
        cut_off(F.col("window_start")).alias("cut_off"),
        (F.col("avg_price") / F.lag("avg_price").over(in_order)).alias("previous_ratio"),
        (F.lead("avg_price").over(in_order) / F.col("avg_price")).alias("next_ratio"),
    )


def with_market(prices: DataFrame, scored_news: DataFrame, observations: DataFrame) -> DataFrame:
    """The price features with the news and macro data known at their cut-offs."""
    known = known_macro(observations, prices.select("cut_off").distinct())
    joined = prices.join(recent_news(scored_news), "cut_off", "left").join(known, "cut_off", "left")
    return joined.select(*FEATURE_COLUMNS)


# --- Reference SQL (DuckDB) -------------------------------------------------


def _features_sql() -> str:
    from tidemark.operators.macro import MACRO_USABLE_LANDED_SQL
    from tidemark.operators.news import SCORED_NEWS_SQL
    from tidemark.sources.messages import DECODED_TRADES_SQL, sql_iso_instant

    minute = sql_floor("event_ts", MICROS_PER_MINUTE)
    timely = f"""
SELECT * FROM (SELECT d.*, {sql_iso_instant('event_time')} AS event_ts FROM ({DECODED_TRADES_SQL}) d) t
WHERE "timestamp" <= {minute} + INTERVAL {1 + CUT_OFF_MINUTES} MINUTE
"""
    return f"""
WITH b AS MATERIALIZED (
  SELECT symbol, window_start, avg_price, volatility, trade_count,
    window_end + INTERVAL {CUT_OFF_MINUTES} MINUTE AS cut_off,
    avg_price / lag(avg_price) OVER w AS previous_ratio, lead(avg_price) OVER w / avg_price AS next_ratio
  FROM ({bars.bars_sql(timely)}) x WHERE symbol IS NOT NULL AND avg_price > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
), c AS MATERIALIZED (SELECT DISTINCT cut_off FROM b),
news AS MATERIALIZED (SELECT "timestamp" AS landed, sentiment_score FROM ({SCORED_NEWS_SQL}) s WHERE event_ts IS NOT NULL),
n AS (
  SELECT cut_off, avg(sentiment_score) AS sentiment_score, count(*) AS news_count
  FROM c JOIN news ON landed <= cut_off AND landed > cut_off - INTERVAL {NEWS_MINUTES} MINUTE GROUP BY cut_off
), macro AS MATERIALIZED ({MACRO_USABLE_LANDED_SQL}),
v AS (
  SELECT cut_off, series_id, arg_max(value, struct_pack(n := date IS NOT NULL, d := date, e := event_ts, v := value)) AS value
  FROM c JOIN macro ON landed <= cut_off GROUP BY cut_off, series_id
), m AS (
  SELECT cut_off, to_json(map_from_entries(list(struct_pack(k := series_id, v := CAST(value AS VARCHAR)) ORDER BY series_id))) AS macro_snapshot
  FROM v GROUP BY cut_off
)
SELECT {', '.join(FEATURE_COLUMNS)} FROM b LEFT JOIN n USING (cut_off) LEFT JOIN m USING (cut_off)
"""


# Feature rows from what had landed by each minute's cut-off.
MARKET_FEATURES_SQL = _features_sql()
