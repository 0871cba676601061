"""The newest rows of a long lake without reading all of it.

Dashboards ask for rows of the last minutes, while the lake holds years. Both
functions first find out how far back an answer reaches, and hand on only that span.
Its bounds are plain comparisons with ``window_start``, so a scan passes over the
files and row groups that lie outside. Rows for the same minute stay together, so
the answer is the one that the whole lake gives.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import serving

DAY = dt.timedelta(days=1)


def _instant(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00+00:00").cast("timestamp")


def day_spans(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """The days as spans of successive ones: first day, and the day after the last."""
    spans: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(days)):
        if spans and spans[-1][1] == day:
            spans[-1] = (spans[-1][0], day + DAY)
        else:
            spans.append((day, day + DAY))
    return spans


def last_days_of_symbols(lake: DataFrame) -> DataFrame:
    """The rows of those days on which some symbol has its newest minute.

    On a live lake these are today and the days on which delisted symbols ended. They
    are found from two columns, added up before any shuffle; the driver gets one row for
    each such day.
    """
    ends = lake.groupBy("symbol").agg(F.to_date(F.max("window_start")).alias("day")).select("day").distinct()
    days = [r["day"] for r in ends.collect()]
    start = F.col("window_start")
    spans = [(start >= _instant(first)) & (start < _instant(end)) for first, end in day_spans([d for d in days if d])]
    if None in days:
        spans.append(start.isNull())
    return lake.where(reduce(Column.__or__, spans, F.lit(False)))


def recent_alerts(lake: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` alerts, read backwards from the newest day until there are enough.

    Each try reaches back twice as far as the one before, so all tries together read
    at most about twice the rows of the last. With too few alerts the whole lake is read.
    """
    first, last = lake.agg(F.to_date(F.min("window_start")), F.to_date(F.max("window_start"))).first()
    reach = DAY
    while last is not None and last - reach >= first:
        newest = serving.recent_alerts(lake.where(F.col("window_start") >= _instant(last - reach + DAY)), n)
        if newest.count() == n:
            return newest
        reach *= 2
    return serving.recent_alerts(lake, n)
