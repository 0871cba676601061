"""Daily values of portfolios from the price history in the enriched lake.

Prices come first: one row per symbol with its closing price of every day, carried
over days without one. Holdings are added up per customer and symbol and joined to
those rows, so the large side meets a table that grows with symbols only; days are
unfolded after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(value: Column) -> Column:
    """NaN is greater than every number."""
    return F.abs(value) < F.lit(float("inf"))


def unpriced_curve(lake: DataFrame) -> DataFrame:
    """The UTC days on which any lake row starts, as one array of (day, price) without prices."""
    point = F.struct(F.to_date("window_start").alias("day"), F.lit(None).cast("double").alias("price"))
    return lake.agg(F.array_sort(F.collect_set(point)).alias("curve"))


def price_curves(lake: DataFrame) -> DataFrame:
    """Each symbol's price at the end of every lake day, as an array of (day, price).

    That is the mean price of the newest minute so far with a finite one above 0, and
    NULL before the first. Of rows for the same minute the last written counts.
    """
    price = F.col("avg_price")
    written = F.when(_finite(price) & (price > 0), F.struct("window_start", "batch_id", "processed_at", "avg_price"))
    closing = lake.where(F.col("symbol").isNotNull()).groupBy("symbol", F.to_date("window_start").alias("day")).agg(
        F.max(written)["avg_price"].alias("closing")
    )
    every_day = closing.select("symbol").distinct().withColumn("day", F.explode(unpriced_curve(lake).scalar()["day"]))
    so_far = Window.partitionBy("symbol").orderBy("day")
    carried = every_day.join(closing, ["symbol", "day"], "left").select(
        "symbol", F.struct("day", F.last("closing", ignorenulls=True).over(so_far).alias("price")).alias("point")
    )
    return carried.groupBy("symbol").agg(F.array_sort(F.collect_list("point")).alias("curve"))


def portfolio_values(holdings: DataFrame, lake: DataFrame) -> DataFrame:
    """The value of each customer's holdings at the end of every day of the lake.

    ``holdings`` have ``customer_id``, ``symbol`` and ``units``; repeated rows add up, and
    rows lacking one of the three or with units that are not finite are left out. A
    symbol without a price yet adds nothing to the value and counts in ``unpriced_count``.
    """
    usable = holdings.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull() & _finite(F.col("units")))
    held = usable.groupBy("customer_id", "symbol").agg(F.sum("units").alias("units"))
    # Laid out by customer, so that the last aggregation needs no shuffle of the unfolded days.
    priced = held.join(price_curves(lake), "symbol", "left").repartition("customer_id")
    by_day = priced.select("customer_id", "units", F.inline(F.coalesce("curve", unpriced_curve(lake).scalar())))
    return by_day.groupBy("customer_id", "day").agg(
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("portfolio_value"),
        F.count("*").alias("symbol_count"),
        F.count_if(F.col("price").isNull()).alias("unpriced_count"),
    )
