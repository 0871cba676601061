from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.compare import assert_same, duckdb_frame
from tidemark.operators import serving
from tidemark.plans import lake as lake_queries
from tidemark.sources import cache, lake
from tidemark.sources.schemas import WRITTEN_COLUMNS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


LAKE_SQL = "SELECT * FROM market_windows"


def test_lake_dedup(spark, folder):
    assert_same(lake_queries.lake_dedup(spark, folder), folder, serving.LAKE_DEDUP_SQL)


def test_latest_per_symbol(spark, folder):
    assert_same(lake_queries.latest_per_symbol(spark, folder), folder, serving.LATEST_PER_SYMBOL_SQL)


def test_symbol_history(spark, folder):
    assert_same(lake_queries.symbol_history(spark, folder), folder, serving.SYMBOL_HISTORY_SQL)


def test_lake_alerts(spark, folder):
    assert_same(lake_queries.lake_alerts(spark, folder), folder, serving.LAKE_ALERTS_SQL)


def test_recent_alerts(spark, folder):
    assert_same(lake_queries.recent_alerts(spark, folder), folder, serving.RECENT_ALERTS_SQL)


def _parsed(frame):
    out = []
    for key, value in zip(frame["key"], frame["value"]):
        obj = json.loads(value)
        out.append((key, obj))
    return out


def test_alert_messages(spark, folder):
    got = lake_queries.alert_messages(spark, folder).toPandas()
    want = duckdb_frame(folder, serving.LAKE_ALERTS_SQL)
    assert len(got) == len(want)
    keys = []
    for _, r in want.iterrows():
        ws = r["window_start"].tz_convert("UTC")
        text = ws.strftime("%Y-%m-%d %H:%M:%S") + (f".{ws.microsecond:06d}".rstrip("0") if ws.microsecond else "")
        keys.append(text if r["symbol"] is None else f"{r['symbol']}-{text}")
    assert sorted(got["key"]) == sorted(keys)
    for _, obj in _parsed(got):
        assert "batch_id" in obj and "processed_at" in obj
        assert all(v is not None for v in obj.values())
        assert obj["processed_at"].endswith("Z")


def test_cache_entries(spark, folder):
    got = lake_queries.cache_entries(spark, folder, prefix="p").toPandas()
    want = duckdb_frame(folder, serving.LATEST_PER_SYMBOL_SQL)
    assert len(got) == len(want)
    assert set(got["ttl_seconds"]) == {3600}
    by_key = dict(_parsed(got))
    for _, r in want.iterrows():
        key = f"p:{r['symbol'] if r['symbol'] is not None else 'market'}:latest"
        obj = by_key[key]
        assert set(obj) == set(WRITTEN_COLUMNS)
        assert obj["batch_id"] == r["batch_id"]
        stamp = dt.datetime.fromisoformat(obj["processed_at"].replace("Z", "+00:00"))
        assert stamp == r["processed_at"].to_pydatetime()


class FileClient:
    """A stand-in cache client that appends each set to a file in a folder."""

    folder = None

    def __init__(self, folder):
        self.folder = folder

    def set(self, key, value, ex=None):
        with open(os.path.join(self.folder, f"{os.getpid()}.jsonl"), "a") as fh:
            fh.write(json.dumps([key, value, ex]) + "\n")


def test_cache_writer_is_idempotent(spark, data_root, tmp_path):
    entries = lake_queries.cache_entries(spark, f"{data_root}/sf0.01")
    target = str(tmp_path)
    cache.write_cache(entries, lambda: FileClient(target))
    cache.write_cache(entries, lambda: FileClient(target))
    state = {}
    for name in os.listdir(target):
        with open(os.path.join(target, name)) as fh:
            for line in fh:
                key, value, ex = json.loads(line)
                assert ex == 3600
                state[key] = value
    expected = {r["key"]: r["value"] for r in entries.collect()}
    assert state == expected


def test_stamp_batch(spark, folder):
    when = dt.datetime(2031, 3, 6, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    got = lake_queries.stamp_batch(spark, folder, batch_id=42, processed_at=when).toPandas()
    want = duckdb_frame(folder, LAKE_SQL)
    assert len(got) == len(want)
    assert list(got.columns) == list(WRITTEN_COLUMNS)
    assert set(got["batch_id"]) == {42}
    assert {t.to_pydatetime().replace(tzinfo=dt.timezone.utc) for t in got["processed_at"]} == {when}


def test_lake_roundtrip(spark, folder, tmp_path):
    path = str(tmp_path / "lake")
    df = lake_queries.lake_roundtrip(spark, folder, lake_path=path)
    assert_same(df, folder, LAKE_SQL)
    # Two appends over two months.
    assert max(r.n_files for r in lake.symbol_files(spark, path).collect()) <= 4
    # Re-appending batches already present replaces them.
    lake.write_lake(lake_queries.load_lake(spark, folder), path)
    assert lake.read_lake(spark, path).count() == duckdb_frame(folder, "SELECT count(*) n FROM market_windows")["n"][0]


def test_lake_symbol_filter_prunes(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    path = str(tmp_path / "lake")
    lake_queries.lake_roundtrip(spark, folder, lake_path=path).count()
    plan = lake.read_symbol(spark, path, "BTCUSDT")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "BTCUSDT" in plan


def test_jdbc_roundtrip(spark, folder):
    assert_same(lake_queries.jdbc_roundtrip(spark, folder), folder, LAKE_SQL)


def test_empty_and_missing_symbols_stay_apart(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.sources import lake

    row = lake_queries.load_lake(spark, f"{data_root}/sf0.001").limit(1)
    symbols = ["", None, "~", "~~", "A~", "BTC/USD"]
    rows = row.withColumn("symbol", F.explode(F.array(*[F.lit(s).cast("string") for s in symbols])))
    path = str(tmp_path / "lake")
    for _ in range(2):
        lake.write_lake(rows, path)
        assert sorted(repr(r.symbol) for r in lake.read_lake(spark, path).collect()) == sorted(map(repr, symbols))
    assert [r.symbol for r in lake.read_symbol(spark, path, "").collect()] == [""]


def test_lake_compaction(spark, folder, tmp_path):
    assert_same(lake_queries.lake_compaction(spark, folder, work=str(tmp_path)), folder, LAKE_SQL)
    before, after = [
        {r.symbol: r.n_files for r in lake.symbol_files(spark, str(tmp_path / name)).collect()}
        for name in ("appended", "compacted")
    ]
    assert set(before) == set(after) and max(before.values()) > 1
    # Four appends over two months leave no more than that, whatever the number of batches.
    assert max(before.values()) <= 8
    assert all(after[s] == 1 for s in before)
    # Appending batches that the compacted lake holds replaces them, and a second compaction changes no row.
    rows = lake_queries.load_lake(spark, folder)
    lake.write_lake(rows.where("batch_id % 3 = 0"), str(tmp_path / "compacted"))
    assert_same(lake.read_lake(spark, str(tmp_path / "compacted")), folder, LAKE_SQL)
    lake.compact_lake(spark, str(tmp_path / "compacted"), str(tmp_path / "again"))
    assert_same(lake.read_lake(spark, str(tmp_path / "again")), folder, LAKE_SQL)


def test_large_symbols_keep_several_files(spark, data_root, tmp_path):
    # Small test partitions would be merged into one task, which writes one file per symbol.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lake_queries.lake_compaction(spark, f"{data_root}/sf0.01", rows_per_file=1, work=str(tmp_path))
    before = {r.symbol: r for r in lake.symbol_files(spark, str(tmp_path / "appended")).collect()}
    after = {r.symbol: r for r in lake.symbol_files(spark, str(tmp_path / "compacted")).collect()}
    assert max(r.n_files for r in after.values()) > 1
    assert all(after[s].n_files <= before[s].n_files and after[s].n_rows == before[s].n_rows for s in before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _minute(symbol, minute, batch_id, price):
    start = dt.datetime(2031, 3, 4, 0, minute, tzinfo=dt.timezone.utc)
    given = {"symbol": symbol, "window_start": start, "window_end": start + dt.timedelta(minutes=1), "avg_price": price}
    return {**dict.fromkeys(WRITTEN_COLUMNS), **given, "trade_count": 1, "batch_id": batch_id, "processed_at": start}


def test_replaced_minutes(spark, tmp_path):
    from tidemark.sources.schemas import WRITTEN_SCHEMA

    def frame(rows):
        return spark.createDataFrame([tuple(r[c] for c in WRITTEN_SCHEMA.fieldNames()) for r in rows], WRITTEN_SCHEMA)

    def held(path):
        return sorted((r["symbol"] or "", r["window_start"].minute, r["avg_price"]) for r in lake.read_lake(spark, path).collect())

    path = str(tmp_path / "lake")
    old = [("A", 0, 1, 1.0), ("A", 0, 2, 1.5), ("A", 1, 1, 2.0), (None, 0, 1, 3.0), ("", 0, 1, 4.0)]
    lake.write_lake(frame([_minute(*r) for r in old]), path)
    recomputed = frame([_minute("A", 0, 0, 10.0), _minute(None, 0, 0, 30.0), _minute("B", 0, 0, 50.0)]).drop("batch_id", "processed_at")
    first = lake.replace_minutes(recomputed, path)
    after = [("", 0, 4.0), ("", 0, 30.0), ("A", 0, 10.0), ("A", 1, 2.0), ("B", 0, 50.0)]
    assert held(path) == after
    assert lake.replace_minutes(recomputed, path) > first > 2
    assert held(path) == after
    assert [r["avg_price"] for r in lake.read_symbol(spark, path, "A").orderBy("window_start").collect()] == [10.0, 2.0]
    # A stream that goes on, or repeats an old batch, neither brings replaced rows back nor touches recomputed ones.
    lake.write_lake(frame([_minute("A", 0, 2, 1.5), _minute("A", 2, 3, 5.0)]), path)
    assert held(path) == sorted([*after, ("A", 2, 5.0)])
    lake.compact_lake(spark, path, str(tmp_path / "compacted"))
    assert held(str(tmp_path / "compacted")) == sorted([*after, ("A", 2, 5.0)])


def test_files_follow_symbols_and_not_batches(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.sources.schemas import WRITTEN_SCHEMA

    minutes = [_minute(symbol, batch, batch, 1.0) for symbol in ("A", None) for batch in range(40)]
    rows = spark.createDataFrame([tuple(m[c] for c in WRITTEN_SCHEMA.fieldNames()) for m in minutes], WRITTEN_SCHEMA)
    path = str(tmp_path / "lake")

    def held():
        return {r.symbol: (r.n_rows, r.n_files) for r in lake.symbol_files(spark, path).collect()}

    lake.write_lake(rows, path)
    assert held() == {"A": (40, 1), None: (40, 1)}
    # A batch appended again replaces its rows among those that share their file.
    later = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    lake.write_lake(rows.where("batch_id = 7").withColumn("window_start", later), path)
    assert held() == {"A": (40, 2), None: (40, 2)}
    lake.replace_minutes(rows.drop("batch_id", "processed_at"), path)
    assert held() == {"A": (41, 2), None: (41, 2)}


def test_an_append_leaves_one_file_for_the_months_of_a_year(spark, tmp_path):
    from tidemark.sources.schemas import WRITTEN_SCHEMA

    minutes = [{**_minute("A", month, 1, 1.0), "window_start": dt.datetime(2031, month, 1, tzinfo=dt.timezone.utc)} for month in range(1, 13)]
    rows = spark.createDataFrame([tuple(m[c] for c in WRITTEN_SCHEMA.fieldNames()) for m in minutes], WRITTEN_SCHEMA)
    lake.write_lake(rows, str(tmp_path / "lake"))
    assert [(r.n_rows, r.n_files) for r in lake.symbol_files(spark, str(tmp_path / "lake")).collect()] == [(12, 1)]


def test_a_single_append_is_opened_without_a_pass_over_its_rows(spark, data_root, tmp_path):
    rows = lake_queries.load_lake(spark, f"{data_root}/sf0.001").where("symbol = 'BTCUSDT'")
    path = str(tmp_path / "lake")

    def jobs_to_open(group):
        spark.sparkContext.setJobGroup(group, "")
        lake.read_lake(spark, path)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    lake.write_lake(rows, path)
    assert jobs_to_open("one append") == 0
    # A second append may hold batches of the first.
    lake.write_lake(rows, path)
    assert jobs_to_open("two appends") > 0
    assert lake.read_lake(spark, path).count() == rows.count() > 0
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
