"""Removal of repeated passages: every byte covered by a string of 200 bytes that starts anywhere else too.

1. In every string of 200 bytes, the one of its 120-byte parts with the least hash is its anchor.
   Equal strings have equal anchors at the same place, and neighbouring strings mostly share one.
2. Anchors found once are set aside: no string around them can occur twice.
3. The strings in a row that share an anchor are its surroundings. Where all of them stand together
   elsewhere too, they are known to be repeated, and one copy speaks for all in the next step.
4. Around each remaining anchor, the bytes of its surroundings go to where the same anchor's other
   surroundings go, and there each of these strings is compared with all others.
5. Each text gets the spans of its strings that were found twice, and drops them.

Defined results: null counts as empty; texts shorter than 200 bytes lose nothing. Repeated rows are
copies of each other, so all of their long strings go. Strings never reach across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import staging, words
from tidemark.llm.blocks import Blocks

U = np.uint64
LENGTH, PART = 200, 120
STEP = 1 << 19
#: Anchors are dealt by the first bits of their hash.
KEY_BITS = 10
#: Bytes of text, and anchors' surroundings, that are worked on at once.
SLICE, TOGETHER = 4 << 20, 2000
#: Strings that are compared at once.
STRINGS = 1_000_000
PLACE = U((1 << 20) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, ~U(0))
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash of each anchor, start of the first string and number of strings in a row that it stands for.

    The last array tells whether the anchor stands at several places among them.
    """
    up, down = words.power_tables(STEP + LENGTH)
    for first in range(0, len(data) - LENGTH + 1, STEP):
        piece = data[first : first + STEP + LENGTH - 1]
        sums = np.zeros(len(piece) + 1, dtype=U)
        np.cumsum(words.EXACT[piece] * up[: len(piece)], out=sums[1:])
        hashes = words.mix((sums[PART:] - sums[:-PART]) * down[: len(piece) - PART + 1])
        least = _least((hashes & ~PLACE) | np.arange(len(hashes), dtype=U), LENGTH - PART + 1)
        # Strings that would reach past the end of their text don't count.
        low, high = np.searchsorted(bounds, [first, first + len(least)], side="right")
        edges = bounds[low : high + 1]
        sizes = np.diff(np.clip(np.concatenate(([first], edges)), first, first + len(least)))
        ends = np.repeat(edges, sizes)
        starts = np.flatnonzero(np.arange(first, first + len(least)) + LENGTH <= ends)
        place = (least[starts] & PLACE).astype(np.int64)
        keys = hashes[place]
        # By hash, not by place: where a text repeats a few words again and again, its anchors are all alike.
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (np.diff(starts) != 1) | (keys[1:] != keys[:-1])
        moves = np.diff(place, prepend=-1) != 0
        moves[new] = False
        new = np.flatnonzero(new)
        several = np.add.reduceat(moves, new, dtype=np.int64) > 0 if len(new) else moves
        yield keys[new], starts[new] + first, np.diff(np.append(new, len(starts))), several


def anchor_counts(texts: DataFrame) -> DataFrame:
    """One row per part of the hash range: the sorted anchors that occur twice or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                found = [x for keys, *_, several in anchors(*words.text_bytes(piece.column(0))) for x in (keys, keys[several])]
                keys = np.sort(np.concatenate([np.zeros(0, U), *found]))
                edges = np.searchsorted(keys >> U(64 - KEY_BITS), np.arange((1 << KEY_BITS) + 1, dtype=U))
                filled = np.flatnonzero(np.diff(edges))
                packed = [keys[edges[p] : edges[p + 1]].tobytes() for p in filled]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(packed, pa.binary())], names=["part", "keys"])

    def merge(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), U))
        again = keys[1:][keys[1:] == keys[:-1]]
        again = again[np.diff(again, prepend=U(0)) != 0]
        return pa.table({"part": [table["part"][0].as_py()], "keys": [again.tobytes()]})

    return texts.mapInArrow(run, "part long, keys binary").groupBy("part").applyInArrow(merge, "part long, keys binary")


def _known(hashes: np.ndarray, rows: list[tuple]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, tuple]]:
    """For each part of a block: the sorted hashes in its range, where they stand in it, and whether they do."""
    for part, packed, *more in rows:
        known = np.frombuffer(packed, U)
        low, high = np.searchsorted(hashes >> U(64 - KEY_BITS), np.array([part, part + 1], dtype=U))
        if len(known) and high > low:
            at = np.minimum(np.searchsorted(known, hashes[low:high]), len(known) - 1)
            yield slice(low, high), at, known[at] == hashes[low:high], tuple(more)


def _repeated_anchors(data: np.ndarray, bounds: np.ndarray, repeated: Blocks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and number of strings of the anchors that occur twice or more, by hash."""
    found = [(k, s, n) for k, s, n, _ in anchors(data, bounds)] or [(np.zeros(0, U), *[np.zeros(0, np.int64)] * 2)]
    keys, starts, counts = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(keys)
    keys, starts, counts = keys[order], starts[order], counts[order]
    again = np.zeros(len(keys), dtype=bool)
    for block in repeated:
        for own, _, same, _ in _known(keys, block):
            again[own] = same
    return keys[again], starts[again], counts[again]


def _contents(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each anchor's surroundings."""
    out = np.zeros(len(starts), dtype=U)
    up, _ = words.power_tables(1 << int(counts.max(initial=1) + LENGTH).bit_length())
    for at in range(0, len(starts), TOGETHER):
        s, sizes = starts[at : at + TOGETHER], counts[at : at + TOGETHER] + LENGTH - 1
        local = words.ranges(np.zeros(len(s), np.int64), sizes)
        values = words.EXACT[data[np.repeat(s, sizes) + local]] * up[local]
        out[at : at + TOGETHER] = words.mix(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    return out


def _places(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each place in all texts."""
    return words.mix(digests.astype(U) + words.mix(starts.astype(U) + U(1)))


def content_counts(source: DataFrame, repeated: Blocks) -> DataFrame:
    """One row per part of the hash range: contents of surroundings found twice or more, each with the place that speaks for it."""

    def fold(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both in order, whether an entry is the first of its hash, and whether it is the second."""
        order = np.lexsort((places, hashes))
        hashes, places = hashes[order], places[order]
        first = np.ones(len(hashes), dtype=bool)
        first[1:] = hashes[1:] != hashes[:-1]
        second = ~first
        second[1:] &= first[:-1]
        return hashes, places, first, second

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                data, bounds = words.text_bytes(piece.column(1))
                _, starts, counts = _repeated_anchors(data, bounds, repeated)
                owner = np.searchsorted(bounds, starts, side="right") - 1
                places = _places(piece.column(0).to_numpy()[owner], starts - bounds[owner])
                hashes, places, first, second = fold(_contents(data, starts, counts), places)
                hashes, places = hashes[first | second], places[first | second]
                edges = np.searchsorted(hashes >> U(64 - KEY_BITS), np.arange((1 << KEY_BITS) + 1, dtype=U))
                filled = np.flatnonzero(np.diff(edges))
                packed = [pa.array([x[edges[p] : edges[p + 1]].tobytes() for p in filled], pa.binary()) for x in (hashes, places)]
                yield pa.RecordBatch.from_arrays([pa.array(filled), *packed], names=["part", "contents", "places"])

    def merge(table: pa.Table) -> pa.Table:
        hashes, places, _, second = fold(*(np.frombuffer(b"".join(table[c].to_pylist()), U) for c in ("contents", "places")))
        speaks = np.flatnonzero(second) - 1
        return pa.table({"part": [table["part"][0].as_py()], "contents": [hashes[speaks].tobytes()], "places": [places[speaks].tobytes()]})

    schema = "part long, contents binary, places binary"
    return source.select("digest", "text").mapInArrow(run, schema).groupBy("part").applyInArrow(merge, schema)


def surroundings(source: DataFrame, repeated: Blocks, copied: Blocks) -> DataFrame:
    """One row per repeated anchor of a text: the span of the strings it stands for, whether all of them
    are known to be repeated (`whole`), and their bytes where they are to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                data, bounds = words.text_bytes(piece.column(2))
                keys, starts, counts = _repeated_anchors(data, bounds, repeated)
                owner = np.searchsorted(bounds, starts, side="right") - 1
                places = _places(piece.column(1).to_numpy()[owner], starts - bounds[owner])
                contents = _contents(data, starts, counts)
                order = np.argsort(contents)
                whole, sent = np.zeros(len(keys), dtype=bool), np.ones(len(keys), dtype=bool)
                for block in copied:
                    for own, at, same, (speaking,) in _known(contents[order], block):
                        rows = order[own]
                        whole[rows] = same
                        sent[rows] = ~same | (np.frombuffer(speaking, U)[at] == places[rows])
                for at in range(0, len(keys), TOGETHER):
                    k, s, n, w, t, o = (x[at : at + TOGETHER] for x in (keys, starts, counts, whole, sent, owner))
                    sizes = n + LENGTH - 1
                    blob = data[words.ranges(s[t], sizes[t])]
                    offsets = np.concatenate(([0], np.cumsum(np.where(t, sizes, 0)))).astype(np.int32)
                    strings = pa.Array.from_buffers(
                        pa.binary(), len(s), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(blob.tobytes())]
                    )
                    rows, start = pa.array(o), s - bounds[o]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((k >> U(64 - KEY_BITS)).astype(np.int64)), piece.column(0).take(rows), piece.column(1).take(rows),
                         pa.array(start), pa.array(start + sizes), pa.array(w), strings],
                        names=["part", "key", "digest", "start", "end", "whole", "bytes"],
                    )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"part long, key {kind}, digest long, start long, end long, whole boolean, bytes binary")


def found_twice(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by strings that occur twice or more in the given pieces: piece, start and end in it.

    Equal strings have equal hashes, so the strings are compared in turns, by ranges of the hash, and only
    those of one turn are in memory besides the pieces themselves.
    """
    turns = 1 + (len(data) - (len(bounds) - 1) * (LENGTH - 1)) // STRINGS
    found = [np.zeros(0, dtype=np.int64)]
    for turn in range(turns):
        hashes, at = zip(*((h[own], a[own]) for h, a in _strings(data, bounds) for own in [h % U(turns) == U(turn)]))
        hashes, at = np.concatenate(hashes), np.concatenate(at)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        found.append(at[twice])
    at = np.sort(np.concatenate(found))
    piece = np.searchsorted(bounds, at, side="right") - 1
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
    last = np.append(first[1:], len(at))[: len(first)] - 1
    base = bounds[piece[first]]
    return piece[first], at[first] - base, at[last] + LENGTH - base


def _strings(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and place of every string of LENGTH bytes within the pieces."""
    up, down = words.power_tables(1 << int(np.diff(bounds).max(initial=1)).bit_length())
    for first in range(0, len(bounds) - 1, TOGETHER):
        own = bounds[first : first + TOGETHER + 1]
        sizes = np.diff(own)
        local = words.ranges(np.zeros(len(sizes), np.int64), sizes)
        sums = np.concatenate((np.zeros(1, U), np.cumsum(words.EXACT[data[own[0] : own[-1]]] * up[local])))
        at = words.ranges(own[:-1] - own[0], sizes - LENGTH + 1)
        yield words.mix((sums[at + LENGTH] - sums[at]) * down[local[at]]), at + own[0]


def repeated_spans(source: DataFrame) -> DataFrame:
    """One row per text with repeats: key, digest and `spans`, which may overlap."""
    again = staging.written(anchor_counts(source.select("text")), "anchors")
    kind = source.schema["key"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        strings = table["bytes"].combine_chunks().cast(pa.large_binary())
        _, places, data = strings.buffers()
        bounds = np.frombuffer(places, np.int64)[strings.offset : strings.offset + len(strings) + 1]
        piece, start, end = found_twice(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])
        base = table["start"].to_numpy()[piece]
        rows = pa.array(piece)
        return pa.table({
            "key": table["key"].take(rows), "digest": table["digest"].take(rows), "start": base + start, "end": base + end
        })

    repeated = Blocks(again, ["keys"])
    copied = Blocks(staging.written(content_counts(source, repeated), "copied-surroundings"), ["contents", "places"])
    around = staging.written(surroundings(source, repeated, copied), "surroundings")
    sent = around.where(F.length("bytes") > 0).select("part", "key", "digest", "start", "bytes")
    spans = sent.groupBy("part").applyInArrow(compare, f"key {kind}, digest long, start long, end long")
    spans = spans.union(around.where("whole").select("key", "digest", "start", "end"))
    return spans.groupBy("key", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _kept(text: pa.Buffer, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and separate spans that go, and the bytes that stay."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    edges = [0, *(x for span in merged for x in span), text.size]
    view = memoryview(text)
    kept = b"".join(view[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return text.size, text.size - len(kept), len(merged), kept


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, the bytes that stay (`kept`), and how many bytes and spans went."""
    text = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{key}`"), text).alias("digest"), text.alias("text"))
    spans = repeated_spans(source).select(F.col("key").alias("k"), F.col("digest").alias("d"), "spans")
    joined = source.join(spans, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left")
    kind = source.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                rows = [_kept(t.as_buffer(), spans or ()) for t, spans in zip(piece.column(1), piece.column(2).to_pylist())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    out = joined.select("key", "text", "spans").mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("key", key)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every repeated passage from every document; the kept bytes are given by their digest."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
