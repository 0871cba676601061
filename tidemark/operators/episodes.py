"""Alert episodes: successive alert minutes of a symbol joined into one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_MINUTE
from tidemark.operators.enrich import MARKET_ALERTS_SQL

GAP_MICROS = 5 * MICROS_PER_MINUTE


def alert_episodes(alerts: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """One row per episode of a symbol; an alert at most the gap after the last one's end continues it.

    Alerts are one row per symbol and minute, so the rows that a symbol brings to
    its task grow with the time covered and not with the number of trades.
    """
    in_time = Window.partitionBy("symbol").orderBy("window_start")
    idle = F.unix_micros("window_start") - F.unix_micros(F.lag("window_end").over(in_time))
    opens = F.when(idle <= gap_micros, 0).otherwise(1)
    numbered = alerts.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(in_time))
    # Of two scores equally far from zero, the positive one is the greater.
    farthest = F.struct(F.abs("sentiment_score"), F.col("sentiment_score"))
    return (
        numbered.groupBy("symbol", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).alias("alert_count"),
            F.max("volatility").alias("max_volatility"),
            F.max_by("sentiment_score", F.when(F.col("sentiment_score").isNotNull(), farthest)).alias("peak_sentiment"),
        )
        .drop("episode")
    )


# Episodes of the enriched table's alerts, five minutes apart at most.
ALERT_EPISODES_SQL = f"""
SELECT symbol, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alert_count,
  max(volatility) AS max_volatility,
  CASE WHEN max(sentiment_score) >= -min(sentiment_score) THEN max(sentiment_score)
    ELSE min(sentiment_score) END AS peak_sentiment
FROM (
  SELECT *, count(*) FILTER (before IS NULL OR window_start > before + INTERVAL 5 MINUTE)
    OVER (PARTITION BY symbol ORDER BY window_start) AS episode
  FROM (
    SELECT *, lag(window_end) OVER (PARTITION BY symbol ORDER BY window_start) AS before
    FROM ({MARKET_ALERTS_SQL}) a
  ) b
) c
GROUP BY symbol, episode
"""
