"""Token ids of whole texts in compact files, in the order of the documents' keys.

Ids are stored by patched frame of reference: each block of `BLOCK` ids is written
as differences from its least id, in as many bits as `FITTING` of them need. The
few that need more are patched from a list of exceptions. Where each block starts
in the packed bytes is written beside them, so that a stretch of ids can be read
without unpacking the rest.

The files are Parquet, a row for some successive documents. A second small table
tells how many ids lie before each part of the files, so every id has one position
in the whole collection.

Defined results: a null or empty text has the end mark alone. A null key comes
first. Rows with equal keys are ordered by their texts, and repeated rows are all kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm import tokens, words

END_TOKEN = 2
#: Ids in a block, and how many of them its bits have to suit.
BLOCK, FITTING = 128, 116
#: Ids in a row of the files, unless a single document has more.
ROW_IDS = 1 << 18
COLUMNS = (
    "part int, first long, n long, keys array<{kind}>, sizes array<long>, least array<int>, width array<tinyint>, "
    "block_start array<long>, packed binary, patched array<tinyint>, place array<tinyint>, exception array<int>"
)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of ids as least id, bits, start in the packed bytes, and exceptions. There has to be an id."""
    table = np.full((-(-len(ids) // BLOCK), BLOCK), ids[-1], dtype="<u4")
    table.ravel()[: len(ids)] = ids
    least = table.min(axis=1)
    table -= least[:, None]
    width = np.frexp(np.partition(table, FITTING - 1, axis=1)[:, FITTING - 1].astype(float))[1]
    row, place = np.nonzero(table.astype(np.uint64) >> width[:, None].astype(np.uint64))
    sizes = width * (BLOCK // 8)
    start = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        single = np.unpackbits(table[own].view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little")
        flat = np.packbits(single[:, :, :bits].reshape(len(own), -1), axis=1, bitorder="little")
        packed[start[own][:, None] + np.arange(flat.shape[1])] = flat
    return {
        "least": least.astype(np.int32), "width": width.astype(np.int8), "block_start": start.astype(np.int64), "packed": packed,
        "patched": np.bincount(row, minlength=len(table)).astype(np.int8),
        "place": place.astype(np.int8), "exception": table[row, place].astype(np.int32),
    }


def unpack(blocks: dict[str, np.ndarray], first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of the blocks from `first` up to `end`; the last one may be filled up with copies of its last id."""
    end = len(blocks["least"]) if end is None else end
    width, start = blocks["width"][first:end].astype(np.int64), blocks["block_start"][first:end]
    table = np.zeros((end - first, BLOCK), dtype="<u4")
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        flat = blocks["packed"][start[own][:, None] + np.arange(bits * BLOCK // 8)]
        single = np.zeros((len(own), BLOCK, 32), dtype=np.uint8)
        single[:, :, :bits] = np.unpackbits(flat, axis=1, bitorder="little").reshape(len(own), BLOCK, bits)
        table[own] = np.packbits(single, axis=2, bitorder="little").view("<u4")[:, :, 0]
    patches = np.concatenate(([0], np.cumsum(blocks["patched"].astype(np.int64))))
    some = slice(patches[first], patches[end])
    row = np.repeat(np.arange(end - first), blocks["patched"][first:end])
    table[row, blocks["place"][some]] = blocks["exception"][some]
    return (table + blocks["least"][first:end, None].astype("<u4")).ravel()


def write(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> None:
    """Write the token ids of all texts to the new folder `path`, each text followed by the end mark."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    vocabulary = vocabulary or tokens.vocabulary_file()
    # The row number splits a key that many rows share.
    order = ["key", F.xxhash64("text"), "row"]
    ordered = source.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = tokens.encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in words.slices(batch, "text"):
                ids, bounds = encoder.encode(piece.column(1))
                ids = np.insert(ids, bounds[1:], END_TOKEN)
                bounds = bounds + np.arange(len(bounds))
                at = 0
                while at < piece.num_rows:
                    upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + ROW_IDS, side="right")) - 1)
                    own = ids[bounds[at] : bounds[upto]]
                    blocks = pack(own)
                    lists = {n: pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for n, v in blocks.items() if n != "packed"}
                    lists["packed"] = pa.array([blocks["packed"].tobytes()], pa.binary())
                    lists["keys"] = pa.ListArray.from_arrays([0, upto - at], piece.column(0).slice(at, upto - at))
                    lists["sizes"] = pa.ListArray.from_arrays([0, upto - at], pa.array(np.diff(bounds[at : upto + 1])))
                    fixed = {"part": pa.array([part], pa.int32()), "first": pa.array([done]), "n": pa.array([len(own)])}
                    yield pa.RecordBatch.from_pydict({n: (fixed | lists)[n] for n in names})
                    done, at = done + len(own), upto

    schema = COLUMNS.format(kind=kind)
    names = [field.split()[0] for field in schema.replace(f"<{kind}>", "").split(", ")]
    ordered.select("key", "text").mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    # One number for each part, not for each document.
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before = accumulate((r["n"] for r in totals), initial=0)
    parts = spark.createDataFrame([(r["part"], b) for r, b in zip(totals, before)], "part int, ids_before long")
    parts.coalesce(1).write.parquet(f"{path}/parts")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files, with the position of their first id in the whole collection."""
    parts = spark.read.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/blocks").join(F.broadcast(parts), "part").withColumn("start", F.col("ids_before") + F.col("first"))


def _blocks(batch: pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    held = {n: batch.column(n)[row] for n in ("least", "width", "block_start", "patched", "place", "exception")}
    return {n: v.values.to_numpy() for n, v in held.items()} | {"packed": np.frombuffer(batch.column("packed")[row].as_buffer(), np.uint8)}


def _documents(spark: SparkSession, path: str, key: str, column: str, kind: str, values) -> DataFrame:
    """Key, start and number of ids of each document, and what `values` makes of its ids."""
    rows = _rows(spark, path)
    key_kind = rows.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("sizes")[row].values.to_numpy()
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                ids = unpack(_blocks(batch, row))[: bounds[-1]]
                start = bounds[:-1] + batch.column("start")[row].as_py()
                columns = [batch.column("keys")[row].values, pa.array(start), pa.array(sizes), values(ids, bounds)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", column])

    found = rows.mapInArrow(run, f"key {key_kind}, start long, n_tokens long, {column} {kind}")
    return found.withColumnRenamed("key", key)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, the number of ids before it, how many it has, and its ids."""

    def listed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))

    return _documents(spark, path, key, "ids", "array<int>", listed)


def digests(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """As `read`, with the crc32 of the ids as little-endian 32-bit numbers in place of the ids."""

    def summed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.int64())

    return _documents(spark, path, key, "ids_crc32", "long", summed)


def stretch(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """The ids at the positions from `first` up to `end`, as rows of (start, ids); only their blocks are unpacked."""
    rows = _rows(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n") > first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n = batch.column("start")[row].as_py(), batch.column("n")[row].as_py()
                low, high = max(first - start, 0), min(end - start, n)
                block = low // BLOCK
                ids = unpack(_blocks(batch, row), block, -(-high // BLOCK))[low - block * BLOCK : high - block * BLOCK]
                yield pa.RecordBatch.from_pydict({"start": [start + low], "ids": [ids.astype(np.int32)]})

    return rows.mapInArrow(run, "start long, ids array<int>")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and tell what the files hold of each document."""
    path = session.work_folder(spark, "token-files")
    write(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return digests(spark, path)
