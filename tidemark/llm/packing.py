"""Packing of documents into training sequences as a cutting-stock problem.

Documents are encoded once; a document longer than a sequence gives full pieces
and a rest. How many pieces of each length there are is all that the plan needs:
column generation solves the linear program over patterns of lengths, with
knapsack dynamic programming to find the pattern worth adding. The patterns'
rounded counts, and a best fit for what rounding leaves, become ranges of ranks,
and each piece takes the sequence that its rank among pieces of its length falls
to. The plan is worked out on lengths in steps of `STEP` tokens, so its size does
not depend on the number of documents.

Defined results: a null or empty text is a document of one token, the end mark.
Repeated rows are packed each on its own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import staging, tokens, words

SEQUENCE = 2048
END_TOKEN = 1
STEP = 8
#: Pieces of one length are ranked in so many parts side by side.
PARTS = 64


def pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per piece: key, start, length, token ids, and tokens of the whole document."""
    path = vocabulary or tokens.vocabulary_file()
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path)
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, bounds = encoder.encode(part.column(1))
                ids = np.insert(ids, bounds[1:], END_TOKEN).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                row, start, length = [], [], []
                for i, (first, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    for at in range(first, end, size):
                        row.append(i)
                        start.append(at - first)
                        length.append(min(size, end - at))
                row = np.array(row)
                # The pieces follow each other without gaps.
                cuts = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                start, length, total = (pa.array(c, pa.int64()) for c in (start, length, np.diff(bounds)[row]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), start, length, pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids)), total],
                    names=["key", "start", "length", "ids", "doc_tokens"],
                )

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids array<int>, doc_tokens long"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def best_pattern(worth: np.ndarray, units: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of lengths that fits into `room`, each usable again and again."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = np.searchsorted(units, c, side="right")
        value[c] = value[c - 1]
        if fits:
            got = worth[:fits] + value[c - units[:fits]]
            k = int(np.argmax(got))
            if got[k] > value[c] + 1e-12:
                value[c], choice[c] = got[k], k
    pattern, c = np.zeros(len(units)), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= units[choice[c]]
    return value[room], pattern


def solve(units: np.ndarray, demand: np.ndarray, room: int, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, within `gap` of the linear program's optimum.

    It ends when no pattern is worth more than 1 + `gap`, or the patterns are that close to having no room left.
    """
    most = room // units
    basis = np.diag(most.astype(float))
    inverse = np.diag(1.0 / most)
    cost = np.ones(len(units))
    use = demand / most
    least = units @ demand / room
    for _ in range(50 * len(units)):
        worth = cost @ inverse
        spare = int(np.argmin(worth))
        if worth[spare] < -1e-9:  # more pieces of this length than needed cost nothing
            column, price = np.zeros(len(units)), 0.0
            column[spare] = -1.0
        else:
            value, column = best_pattern(np.maximum(worth, 0), units, room)
            price = 1.0
            if value <= 1 + gap:
                break
        change = inverse @ column
        able = np.flatnonzero(change > 1e-9)
        leaves = able[np.argmin(use[able] / change[able])]
        amount = use[leaves] / change[leaves]
        use = np.maximum(use - amount * change, 0)
        use[leaves] = amount
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        basis[:, leaves], cost[leaves] = column, price
        if cost @ use <= least * (1 + gap):
            break
    real = cost > 0
    return basis[:, real], use[real]


def best_fit(items: list[int], room: int) -> Counter:
    """Pack single pieces, longest first, each where it leaves the least room; equal patterns are counted."""
    left, held = np.zeros(0, dtype=np.int64), []
    for item in sorted(items, reverse=True):
        open_ = np.flatnonzero(left >= item)
        if len(open_):
            k = open_[np.argmin(left[open_])]
        else:
            left, k = np.append(left, room), len(left)
            held.append([])
        left[k] -= item
        held[k].append(item)
    return Counter(map(tuple, held))


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (units, first rank, end rank, first sequence, pieces in each sequence) for all pieces."""
    if not counts:
        return []
    units = np.array(sorted(counts))
    demand = np.array([counts[u] for u in units.tolist()], dtype=float)
    patterns, use = solve(units, demand, room)
    chosen: list[tuple[dict[int, int], int]] = []
    left = demand.astype(np.int64)
    for column, often in zip(patterns.T.astype(np.int64), np.floor(use + 1e-6).astype(np.int64).tolist()):
        if often > 0:
            chosen.append(({int(units[k]): int(column[k]) for k in np.flatnonzero(column)}, often))
            left -= column * often
    rest = [u for u, n in zip(units.tolist(), left.tolist()) for _ in range(max(n, 0))]
    chosen += [(dict(Counter(held)), often) for held, often in sorted(best_fit(rest, room).items())]
    slots, taken, sequence = [], Counter(), 0
    for held, often in chosen:
        for u, per in held.items():
            slots.append((u, taken[u], taken[u] + per * often, sequence, per))
            taken[u] += per * often
        sequence += often
    return slots


def packed(cut: DataFrame, key: str = "doc_id", size: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Add `sequence_id` and `offset` to the rows of `pieces`.

    A sequence is the `ids` of its pieces in the order of their offsets.
    """
    spark = cut.sparkSession
    whole = staging.written(
        cut.withColumn("piece", F.monotonically_increasing_id()).withColumn("mark", F.xxhash64(key, "start", "ids")), "pieces"
    )
    # Places are worked out without the ids, so those are moved only once.
    cut = whole.select(
        key, "start", "length", "piece", "mark",
        F.ceil(F.col("length") / step).cast("int").alias("units"),
        F.pmod("mark", F.lit(PARTS)).cast("int").alias("part"),
    )
    # At most size / step * PARTS rows, whatever the input.
    counts = cut.groupBy("units", "part").count()
    before = F.sum("count").over(Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("units", "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    total = {r["units"]: r["n"] for r in cut.groupBy("units").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(total, size // step), "slot_units int, first_rank long, end_rank long, first_sequence long, per long"
    )
    order = Window.partitionBy("units", "part").orderBy(key, "start", "mark")
    rank = cut.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(offsets), ["units", "part"])
    placed = rank.withColumn("place", F.col("place") + F.col("earlier")).join(
        F.broadcast(slots),
        (F.col("units") == F.col("slot_units")) & (F.col("place") >= F.col("first_rank")) & (F.col("place") < F.col("end_rank")),
    )
    placed = placed.withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("place") - F.col("first_rank")) / F.col("per"))
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "place")
    earlier = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    places = placed.select("piece", "sequence_id", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return whole.join(places, "piece").select(key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def with_digests(pieces: DataFrame) -> DataFrame:
    """The rows with `ids_crc32`, the crc32 of the ids as little-endian 32-bit numbers, in place of `ids`."""
    at = pieces.columns.index("ids")
    fields = [("ids_crc32", "long") if name == "ids" else (name, kind) for name, kind in pieces.dtypes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(at)
            ids, cuts = listed.values.to_numpy().astype("<u4"), listed.offsets.to_pylist()
            digests = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
            columns = [digests if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    return pieces.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in fields))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; the ids of each piece are given as a digest."""
    return with_digests(packed(pieces(spark.read.parquet(f"{folder}/documents.parquet"))))
