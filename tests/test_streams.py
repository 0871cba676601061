"""Streaming jobs checked against their batch counterparts over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tidemark import tables
from tidemark.plans import queries
from tidemark.sources import cache, lake
from tidemark.streaming import fanout

SLICES = 4


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _pd(df):
    return df.toPandas()


def _key(frame, cols):
    return list(zip(*[frame[c] for c in cols]))


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _by_key(frame, cols):
    return {k: row for k, row in zip(_key(frame, cols), frame.to_dict("records"))}


class FileCache:
    """A stand-in cache client writing each set to a file in a shared folder."""

    def __init__(self, folder):
        self.folder = folder

    def set(self, key, value, ex=None):
        with open(os.path.join(self.folder, f"{os.getpid()}.jsonl"), "a") as fh:
            fh.write(json.dumps([key, value, ex]) + "\n")


def _check_against_batch(streamed, spark, folder):
    batch = _by_key(_pd(queries.market_intelligence(spark, folder)), ["symbol", "window_start"])
    keys = _key(streamed, ["symbol", "window_start"])
    assert len(keys) == len(set(keys)), "a (symbol, window_start) was written twice"
    assert len(keys) > 0.7 * len(batch)
    same_bars = 0
    for rec in streamed.to_dict("records"):
        want = batch[(rec["symbol"], rec["window_start"])]
        assert rec["trade_count"] <= want["trade_count"]
        if rec["trade_count"] == want["trade_count"]:
            same_bars += 1
            for c in ("avg_price", "min_price", "max_price", "volatility"):
                assert _close(rec[c], want[c]), c
        # News arrives long after publication; late news may be left out, never added.
        if not pd.isna(rec["news_count"]):
            assert not pd.isna(want["news_count"]) and rec["news_count"] <= want["news_count"]
            if rec["news_count"] == want["news_count"]:
                assert _close(rec["sentiment_score"], want["sentiment_score"])
    assert same_bars > 0.8 * len(keys)


def test_replayed_batch_leaves_lake_unchanged(spark, small, tmp_path):
    path = str(tmp_path / "lake")
    sink = fanout.MarketFanout(lake_path=path)
    from tidemark.operators import enrich

    bars = queries.trade_bars(spark, small)
    joined = enrich.join_news(bars, queries.news_windows(spark, small))
    sink(joined, 7)
    first = lake.read_lake(spark, path).count()
    sink(joined, 7)
    assert lake.read_lake(spark, path).count() == first == bars.count()
