"""Feature rows: equal to SQL over whole tables, and blind to what lands after the cut-off."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.compare import assert_same
from tidemark.operators.features import MARKET_FEATURES_SQL
from tidemark.plans import queries


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_features_equal_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(queries.market_features(spark, folder), folder, MARKET_FEATURES_SQL, json_columns=("macro_snapshot",))


DAY = dt.datetime(2031, 3, 4, tzinfo=dt.timezone.utc)


def _at(minute: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


# Made-up messages as (landing minute, record).
TRADES = [
    (0.5, {"symbol": "A", "price": 10.0, "quantity": 1, "event_time": _at(0.4).isoformat()}),
    (3.0, {"symbol": "A", "price": 30.0, "quantity": 1, "event_time": _at(0.6).isoformat()}),
    (9.5, {"symbol": "A", "price": 40.0, "quantity": 1, "event_time": _at(9.0).isoformat()}),
]
NEWS = [(m, {"title": "crypto rally", "url": "u", "published_at": _at(-500).isoformat()}) for m in (-2.0, -1.9, 3.0)]
MACRO = [
    (-3000, {"series_id": "S", "date": "2031-03-01", "value": 1.0, "ingestion_time": _at(-3000).isoformat()}),
    (3.0, {"series_id": "S", "date": "2031-03-02", "value": 2.0, "ingestion_time": _at(2).isoformat()}),
    (3.5, {"series_id": "S", "date": "2031-02-01", "value": 9.0, "ingestion_time": _at(3).isoformat()}),
    (4.0, {"series_id": "T", "date": "2031-03-01", "value": 3.0, "ingestion_time": _at(4).isoformat()}),
]
LATE = (
    [(3.1, {"symbol": "A", "price": 99.0, "quantity": 1, "event_time": _at(0.5).isoformat()})],
    [(12.1, {"title": "crypto crash", "url": "v", "published_at": _at(0).isoformat()})],
    [(12.1, {"series_id": "S", "date": "2031-03-03", "value": 7.0, "ingestion_time": _at(1).isoformat()})],
)


def _features(spark, folder, trades, news, macro):
    for name, records in (("trade", trades), ("news", news), ("macro", macro)):
        rows = [(None, json.dumps(r).encode(), name, 0, i, _at(m)) for i, (m, r) in enumerate(records)]
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}_messages.parquet")
    return sorted(map(tuple, queries.market_features(spark, str(folder)).collect()))


def test_only_what_had_landed_counts(spark, tmp_path):
    rows = _features(spark, tmp_path / "in-time", TRADES, NEWS, MACRO)
    # The cut-off of minute 0 is minute 3: what lands right then still counts, and news from minute -2 no more.
    assert [r[2:5] for r in rows] == [(20.0, pytest.approx(2**0.5 / 2), 2), (40.0, None, 1)]
    assert [r[5] for r in rows] == [None, 2.0] and [r[9] for r in rows] == [2.0, None]
    assert [r[7] for r in rows] == [2, None]
    assert [json.loads(r[8]) for r in rows] == [{"S": "2.0"}, {"S": "2.0", "T": "3.0"}]
    late = [old + new for old, new in zip((TRADES, NEWS, MACRO), LATE)]
    assert _features(spark, tmp_path / "late", *late) == rows
