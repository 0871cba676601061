"""Reporting the messages that a windowed stream dropped as late.

A windowed aggregation drops a row whose window had already closed when its
micro-batch ran. Spark reports the watermark of every micro-batch in the
query's progress, so the report takes it from there: which batch read a stretch
of a topic, and which watermark was in force then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import floor_to, plus_micros

LATE_COLUMNS = ("feed", "partition", "offset", "symbol", "event_ts", "window_start", "window_end", "watermark")


def watermark_when_read(query: StreamingQuery, source: str) -> str | None:
    """The watermark (ISO text) that judged the rows last read from ``source``.

    Rows are late against the watermark of the batch before the one that read
    them. NULL when no batch read any, or none had run before.
    """
    progress = query.recentProgress
    reading = [p.batchId for p in progress if any(source in s.description and s.numInputRows > 0 for s in p.sources)]
    marks = [p.eventTime.get("watermark") for p in progress if reading and p.batchId == max(reading) - 1]
    return marks[-1] if marks else None


def late_rows(
    decoded: DataFrame, feed: str, window_micros: int, stretch: Column, watermarks: Sequence[str | None]
) -> DataFrame:
    """The rows whose window had closed by the watermark in force when they were read.

    ``stretch`` tells which of ``watermarks`` applies to a row, counted from 0.
    """
    in_force = F.get(F.array(*[F.lit(w).cast("timestamp") for w in watermarks]), stretch)
    window_start = floor_to(F.col("event_ts"), window_micros)
    symbol = F.col("symbol") if "symbol" in decoded.columns else F.lit(None).cast("string")
    judged = decoded.select(
        F.lit(feed).alias("feed"),
        "partition",
        "offset",
        symbol.alias("symbol"),
        "event_ts",
        window_start.alias("window_start"),
        plus_micros(window_start, window_micros).alias("window_end"),
        in_force.alias("watermark"),
    )
    return judged.where(F.col("window_end") <= F.col("watermark")).select(*LATE_COLUMNS)
