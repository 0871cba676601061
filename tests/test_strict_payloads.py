"""Payloads that only look right, with the values they must give."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numbers import plain_decimal_text
from tidemark.functions.times import iso_instant
from tidemark.sources import articles, exchange, messages, observations, topics

# Deliberately corrupted text made up for the test: what follows, surrounds or replaces an object.
NOT_ONE_OBJECT = ["{},{}] junk", '{},{"_hash_of_text":1}] junk', "{}] junk", "{} junk", "{},{}", "{}]", "{}],[{}", "{'a': 1}", "", "null", "1", "[{}]", "{", None]


def test_trade_messages(spark):
    good = '{"symbol":"X","price":1.5,"quantity":2,"event_time":"2031-03-04T00:00:00.1234567891Z"}'
    values = [good, f" {good}\n", good + " junk", good + ",{}] junk", good + ',{"_hash_of_text":5}]', good + good, good.replace('"', "'"), *NOT_ONE_OBJECT]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    rows = messages.decode_trade_messages(df).orderBy("offset").collect()
    assert [r["symbol"] for r in rows] == ["X", "X"] + [None] * (len(values) - 2)
    assert rows[0]["event_ts"].microsecond == 123456


@pytest.mark.parametrize("price", ['"NaN"', "NaN", '"1.5"', "null", "true", "Infinity"])
def test_only_numbers_are_prices(spark, price):
    df = spark.createDataFrame([(f'{{"symbol":"X","price":{price}}}',)], "value string")
    assert messages.decode_trade_messages(df).first()["price"] is None


def test_frames_and_responses(spark):
    df = spark.createDataFrame([(v,) for v in NOT_ONE_OBJECT if v != "{}"], "frame string")
    assert {r["reason"] for r in exchange.classify_frames(df).collect()} == {"not_json"}
    bodies = df.withColumnRenamed("frame", "body")
    assert {r["reason"] for r in articles.classify_responses(bodies).collect()} == {"not_json"}
    body = '{"observations": [{"date": "2031-01-01", "value": "1"}]}'
    series = spark.createDataFrame([("A", body), ("B", body + " x"), ("C", body + ",{}] x")], "series_id string, body string")
    flat = observations.flatten(series.withColumn("requested_at", F.current_timestamp()))
    assert [r["series_id"] for r in flat.collect()] == ["A"]


def test_time_text_ends_where_it_should(spark):
    df = spark.createDataFrame([("2031-03-04T00:00:00Z\n",), ("2031-03-04T00:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(iso_instant(F.col("t"))).collect()] == [True, False]


def test_plain_decimals_keep_every_digit(spark):
    values = [1e-19, 1e21, 0.00012345678901234567, -2.5e-7, 4.33, 159321.0, 25000000.0, 1.2345678901e9, -1e7, 0.0, 5e-324, math.pi * 1e100]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for value, text in df.select("v", plain_decimal_text(F.col("v"))).collect():
        assert float(text) == value and "E" not in text and "." in text


def test_positions_stay_unique_across_appends(spark, tmp_path):
    rows = spark.createDataFrame([("k", str(i)) for i in range(40)], "key string, value string").repartition(3)
    for _ in range(3):
        topics.publish(rows, "t", folder=str(tmp_path))
    landed = topics.read_topic(spark, f"{tmp_path}/t")
    assert landed.count() == landed.select("partition", "offset").distinct().count() == 120
