"""How prices moved after news articles, by sentiment score.

An article counts from the moment it landed, because nobody could act on it earlier.
Its effect on a symbol is the symbol's last price within a horizon after that moment,
against the last price up to it.

Trades and articles meet in slots as long as the horizon. An article needs the trades
of its own slot and the next one, and the last price from before, which is carried in
as a single row. So a symbol's trades are split by time however many it has, and only
symbols that traded near an article are joined to it. Within a slot both prices come
from one pass in order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_MINUTE

HORIZON_MINUTES = 15


def _slot(at: Column, length: int) -> Column:
    return at - F.pmod(at, F.lit(length))


def last_prices(trades: DataFrame) -> DataFrame:
    """One price per symbol and instant: that of the last trade by topic position. Repeated messages fall together."""
    usable = trades.where("symbol is not null and event_ts is not null and price > 0")
    return usable.groupBy("symbol", F.unix_micros("event_ts").alias("at")).agg(
        F.max_by("price", F.struct("partition", "offset")).alias("price")
    )


def _carried_in(prices: DataFrame, length: int) -> DataFrame:
    """For each symbol and each slot with a trade in it or in the next one, the last price from before the slot."""
    slots = prices.groupBy("symbol", _slot(F.col("at"), length).alias("slot")).agg(F.max_by("price", "at").alias("closing"))
    reached = slots.select("symbol", "slot", "closing").unionByName(
        slots.select("symbol", (F.col("slot") - length).alias("slot"), F.lit(None).cast("double").alias("closing"))
    )
    earlier = Window.partitionBy("symbol").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        reached.groupBy("symbol", "slot").agg(F.max("closing").alias("closing"))
        .select("symbol", "slot", F.last("closing", ignorenulls=True).over(earlier).alias("price"))
    )


def news_impact(prices: DataFrame, articles: DataFrame, horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Counts of rises and falls and the mean price ratio per symbol and sentiment score.

    ``prices`` are those of :func:`last_prices`; ``articles`` have ``timestamp`` (when
    they landed) and ``sentiment_score``. An article counts for a symbol that has a price
    up to that moment and a trade within the horizon after it.
    """
    length = horizon_minutes * MICROS_PER_MINUTE
    landed = articles.groupBy(F.unix_micros("timestamp").alias("at"), "sentiment_score").agg(F.count("*").alias("articles"))
    landed = landed.withColumn("slot", _slot(F.col("at"), length))
    carried = _carried_in(prices, length)

    no_article = (F.lit(None).cast("double").alias("sentiment_score"), F.lit(None).cast("long").alias("articles"))
    own = _slot(F.col("at"), length)
    trades = prices.select("symbol", F.explode(F.array(own, own - length)).alias("slot"), "at", "price", *no_article)
    before_slot = carried.where("price is not null").select("symbol", "slot", (F.col("slot") - 1).alias("at"), "price", *no_article)
    asked = carried.select("symbol", "slot").join(landed, "slot").select(
        "symbol", "slot", "at", F.lit(None).cast("double").alias("price"), "sentiment_score", "articles"
    )

    in_order = Window.partitionBy("symbol", "slot").orderBy("at")
    newest = F.last(F.when(F.col("price").isNotNull(), F.struct("at", "price")), ignorenulls=True)
    seen = trades.unionByName(before_slot).unionByName(asked).withColumns({
        "before": newest.over(in_order.rangeBetween(Window.unboundedPreceding, 0))["price"],
        "after": newest.over(in_order.rangeBetween(Window.unboundedPreceding, length)),
    })
    pairs = seen.where("articles is not null and before is not null and after.at > at").select(
        "symbol", "sentiment_score", "articles", (F.col("after.price") / F.col("before")).alias("ratio"),
        (F.col("after.price") > F.col("before")).alias("rose"), (F.col("after.price") < F.col("before")).alias("fell"),
    )
    return pairs.groupBy("symbol", "sentiment_score").agg(
        F.sum("articles").alias("article_count"),
        F.sum(F.when(F.col("rose"), F.col("articles")).otherwise(0)).alias("rise_count"),
        F.sum(F.when(F.col("fell"), F.col("articles")).otherwise(0)).alias("fall_count"),
        (F.sum(F.col("articles") * F.col("ratio")) / F.sum("articles")).alias("mean_ratio"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------


def _impact_sql() -> str:
    from tidemark.operators.news import DEDUP_SCORED_NEWS_SQL
    from tidemark.sources.messages import DECODE_TRADES_SQL

    position = 'struct_pack(e := event_ts, p := partition, o := "offset")'
    return f"""
WITH a AS MATERIALIZED (
  SELECT row_number() OVER () AS id, "timestamp" AS landed, sentiment_score
  FROM ({DEDUP_SCORED_NEWS_SQL}) n WHERE event_ts IS NOT NULL
), t AS MATERIALIZED (
  SELECT * FROM ({DECODE_TRADES_SQL}) d WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0
), p AS (
  SELECT id, symbol, sentiment_score, arg_max(price, {position}) FILTER (WHERE event_ts <= landed) AS earlier,
    arg_max(price, {position}) FILTER (WHERE event_ts > landed) AS later
  FROM a JOIN t ON event_ts <= landed + INTERVAL {HORIZON_MINUTES} MINUTE
  GROUP BY id, symbol, sentiment_score
)
SELECT symbol, sentiment_score, count(*) AS article_count, count(*) FILTER (WHERE later > earlier) AS rise_count,
  count(*) FILTER (WHERE later < earlier) AS fall_count, avg(later / earlier) AS mean_ratio
FROM p WHERE earlier IS NOT NULL AND later IS NOT NULL GROUP BY symbol, sentiment_score
"""


# Price moves after news per symbol and sentiment score.
NEWS_IMPACT_SQL = _impact_sql()
