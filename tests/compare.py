"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import json
import math

import duckdb
import pandas as pd

TABLES = (
    "trade_messages",
    "news_messages",
    "macro_messages",
    "exchange_frames",
    "news_responses",
    "macro_responses",
    "series_names",
    "market_windows",
    "orders",
    "lineitem",
)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v, json_columns: bool, is_date: bool = False):
    if v is None:
        return None
    if is_date:
        if isinstance(v, pd.Timestamp):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps(_norm_json(v), sort_keys=True)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if json_columns and isinstance(v, str):
        try:
            parsed = json.loads(v)
        except ValueError:
            return v
        return json.dumps(_norm_json(parsed), sort_keys=True)
    return v


def _norm_json(obj):
    if isinstance(obj, dict):
        return {k: _norm_json(x) for k, x in obj.items()}
    if isinstance(obj, list):
        return [_norm_json(x) for x in obj]
    if isinstance(obj, float):
        return float(f"{obj:.12g}")
    if isinstance(obj, str):
        try:
            num = float(obj)
        except ValueError:
            pass
        else:
            if math.isfinite(num):
                return float(f"{num:.12g}")
    return obj


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, "", 0))
        elif isinstance(x, float):
            out.append((1, "float", float(f"{x:.6g}")))
        else:
            out.append((1, str(type(x)), x))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows(frame: pd.DataFrame, json_columns=(), date_columns=()) -> list[tuple]:
    out = []
    records = frame.astype(object).where(frame.notna(), None).to_dict("records")
    for rec in records:
        out.append(tuple(_norm_value(rec[c], c in json_columns, c in date_columns) for c in frame.columns))
    return sorted(out, key=_sort_key)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, json_columns=(), date_columns=()):
    """Equal as multisets of rows, doubles equal to a relative 1e-9."""
    got_rows = rows(got, json_columns, date_columns)
    want_rows = rows(want, json_columns, date_columns)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for i, (g, w) in enumerate(zip(got_rows, want_rows)):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"row {i}: got={g} want={w}"


def assert_same(spark_df, folder: str, sql: str, json_columns=(), ignore=()):
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    keep = [c for c in got.columns if c not in ignore]
    dates = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    assert_frames_close(got[keep], want[keep], json_columns, dates)
