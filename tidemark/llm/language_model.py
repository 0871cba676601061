"""Language-model scores from a log-frequency Bloom filter.

A text's tokens are its lower-cased words and one end mark. The model predicts
each token from the one before it. How often a pair of tokens was seen is kept
on a logarithmic scale in a Bloom filter: a pair of level q is entered q times,
as (pair, 1) to (pair, q), so its level is found by asking for higher and higher
numbers until one is missing. Pairs take about ten bits each, whatever their text.

The probability of a token w after u interpolates the pair's count with the
word's own probability (absolute discounting):

    p(w | u) = max(c(u, w) - D, 0) / C(u) + D * T(u) / C(u) * p(w)

c is the count that stands for the pair's level, C(u) the sum of c over all that
follows u, T(u) how many different tokens do, and D comes from how many pairs
were seen once and twice. p(w) is the word's smoothed share of all tokens.

Everything is learned from all training texts. The tables grow with them, so they
are dealt into blocks of bounded size. Blocks are broadcast one by one, and a
worker holds one block at a time: it asks each block about a whole batch of texts.

Defined results: a null or empty text has one token, the end mark. Repeated rows
are scored each on its own. Without training texts all counts are zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import staging, words
from tidemark.llm.blocks import Blocks

U = np.uint64
START, END = words.mix(np.array([101, 202], dtype=U))
#: Word tables are dealt by the first bits of a word's hash.
WORD_BITS = 8
#: Pairs that one part of the filter is made for.
PART_PAIRS = 1 << 19
#: Bytes of text that a worker looks up at once.
SLICE = 4 << 20
#: Hash functions for a pair's first level and for each higher one.
FIRST_PROBES, MORE_PROBES = 7, 3
TOP_LEVEL = 40
#: The count that stands for each level: 1, then the middle of [2, 4), [4, 8) and so on.
STANDS_FOR = np.array([0.0, 1.0, *(1.4 * 2.0**q for q in range(1, TOP_LEVEL))])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash and that of the token before it, and where each text's tokens begin."""
    hashes, bounds = words.hashed_words(texts)
    token = np.insert(hashes, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[bounds[:-1]] = START
    return token, before, bounds


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log2(counts)).astype(np.int64)


def part_of(before: np.ndarray, token: np.ndarray, parts: int) -> np.ndarray:
    """The filter part of a pair. A token's followers are spread over sixteen parts, so a very common one fills none."""
    return ((words.mix(before + (token & U(15))) >> U(32)) % U(parts)).astype(np.int64)


def probes(pairs: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Bit numbers, within a part of `sizes` bits, that stand for (pair, level)."""
    step = words.mix(pairs + U(level))
    for k in range(FIRST_PROBES if level == 1 else MORE_PROBES):
        yield ((words.mix(step + U(k)) >> U(32)) * sizes) >> U(32)


def filter_bits(pairs: np.ndarray, level: np.ndarray) -> np.ndarray:
    """A filter of the right size with all pairs entered up to their levels, eight bits a byte."""
    entries = FIRST_PROBES * len(pairs) + MORE_PROBES * int((level - 1).sum())
    size = 64 + int(1.45 * entries) // 64 * 64
    bits = np.zeros(size, dtype=bool)
    for q in range(1, int(level.max(initial=0)) + 1):
        for place in probes(pairs[level >= q], q, U(size)):
            bits[place] = True
    return np.packbits(bits)


def _summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Different keys in order, the sum of each value over them, and one position of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], [np.add.reduceat(v[order], first) if len(first) else v for v in values], order[first]


def _split(place: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """The rows of each place, as bytes."""
    order = np.argsort(place, kind="stable")
    place, columns = place[order], [c[order] for c in columns]
    edges = np.flatnonzero(np.diff(place, prepend=-1))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(place)]):
        yield int(place[a]), [c[a:b].tobytes() for c in columns]


def _tallied(texts: DataFrame, tally: Callable, names: list[str]) -> DataFrame:
    """Rows (part, ...) of packed arrays that `tally` makes of each slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                rows = list(_split(*tally(piece.column(0))))
                columns = [pa.array([values[k] for _, values in rows], pa.binary()) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int64()), *columns], names=["part", *names])

    return texts.mapInArrow(run, "part long, " + ", ".join(f"{n} binary" for n in names))


def _array(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def count_words(texts: DataFrame) -> DataFrame:
    """One row per part of the word table: sorted hashes, counts, and their sums."""

    def tally(column: pa.Array):
        token, _, _ = tokens(column)
        keys, (counts,), _ = _summed(token, [np.ones(len(token), dtype=np.int64)])
        return (keys >> U(64 - WORD_BITS)).astype(np.int64), [keys, counts]

    def merge(table: pa.Table) -> pa.Table:
        keys, (counts,), _ = _summed(_array(table, "hashes", U), [_array(table, "counts", np.int64)])
        row = {"part": [table["part"][0].as_py()], "hashes": [keys.tobytes()], "counts": [counts.tobytes()]}
        return pa.table({**row, "n": [int(counts.sum())], "different": [len(keys)]})

    found = _tallied(texts, tally, ["hashes", "counts"]).groupBy("part")
    return found.applyInArrow(merge, "part long, hashes binary, counts binary, n long, different long")


def count_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """One row per part of the filter: its bits, and sums over what follows each token in it."""

    def tally(column: pa.Array):
        token, before, _ = tokens(column)
        _, (counts,), at = _summed(words.chain(before, token), [np.ones(len(token), dtype=np.int32)])
        at = at[order := np.argsort(before[at], kind="stable")]
        return part_of(before[at], token[at], parts), [before[at], token[at], counts[order].astype(np.int32)]

    def merge(table: pa.Table) -> pa.Table:
        before, token = _array(table, "before", U), _array(table, "token", U)
        pairs, (counts,), at = _summed(words.chain(before, token), [_array(table, "counts", np.int32).astype(np.int64)])
        level = levels(counts)
        follow, (types, mass), _ = _summed(before[at], [np.ones(len(at), dtype=np.int64), STANDS_FOR[level]])
        return pa.table({
            "part": [table["part"][0].as_py()], "bits": [filter_bits(pairs, level).tobytes()],
            "follow": [follow.tobytes()], "types": [types.tobytes()], "mass": [mass.tobytes()],
            "once": [int((counts == 1).sum())], "twice": [int((counts == 2).sum())],
        })

    found = _tallied(texts, tally, ["before", "token", "counts"]).groupBy("part")
    return found.applyInArrow(
        merge, "part long, bits binary, follow binary, types binary, mass binary, once long, twice long"
    )


def word_tables(counted: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per part of the word table: hashes, counts, and what is known of the tokens that follow."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for follow, types, mass in zip(*(batch.column(c).to_pylist() for c in ("follow", "types", "mass"))):
                hashes = np.frombuffer(follow, U)
                split = _split(
                    (hashes >> U(64 - WORD_BITS)).astype(np.int64),
                    [hashes, np.zeros(len(hashes), np.int64), np.frombuffer(types, np.int64), np.frombuffer(mass)],
                )
                rows = list(split)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in rows], pa.int64()), *(pa.array([v[k] for _, v in rows], pa.binary()) for k in range(4))],
                    names=["part", "hashes", "counts", "types", "mass"],
                )

    def merge(table: pa.Table) -> pa.Table:
        values = [_array(table, "counts", np.int64), _array(table, "types", np.int64), _array(table, "mass", float)]
        keys, sums, _ = _summed(_array(table, "hashes", U), values)
        row = dict(zip(("hashes", "counts", "types", "mass"), (x.tobytes() for x in (keys, *sums))))
        return pa.table({"part": [table["part"][0].as_py()], **{k: [v] for k, v in row.items()}})

    schema = "part long, hashes binary, counts binary, types binary, mass binary"
    none = F.expr("cast(repeat('\\0', cast(length(hashes) as int)) as binary)")
    own = counted.select("part", "hashes", "counts", none.alias("types"), none.alias("mass"))
    return own.union(pairs.select("follow", "types", "mass").mapInArrow(deal, schema)).groupBy("part").applyInArrow(merge, schema)


class Model:
    """What scoring needs: word tables, the filter, and a few totals."""

    def __init__(self, texts: DataFrame):
        counted = staging.written(count_words(texts), "word-counts")
        n, different = counted.agg(F.sum("n"), F.sum("different")).first()
        self.n, self.different = n or 0, different or 0
        self.parts = 1 + self.n // PART_PAIRS
        pairs = staging.written(count_pairs(texts, self.parts), "pair-filter")
        once, twice = (x or 0 for x in pairs.agg(F.sum("once"), F.sum("twice")).first())
        self.discount = (once + 1) / (once + 2 * twice + 2)
        self.words = Blocks(staging.written(word_tables(counted, pairs), "word-tables"), ["hashes", "counts", "types", "mass"])
        self.filter = Blocks(pairs, ["bits"])

    def look_up(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, number of different followers and their mass, for each of the sorted tokens."""
        counts, types, mass = (np.zeros(len(token), kind) for kind in (np.int64, np.int64, float))
        for block in self.words:
            for part, hashes, *columns in block:
                low = np.searchsorted(token, U(part << (64 - WORD_BITS)))
                high = np.searchsorted(token, U(((part + 1) << (64 - WORD_BITS)) - 1), side="right")
                keys = np.frombuffer(hashes, U)
                at = np.minimum(np.searchsorted(keys, token[low:high]), len(keys) - 1)
                known = keys[at] == token[low:high]
                for out, column in zip((counts, types, mass), columns):
                    out[low:high][known] = np.frombuffer(column, out.dtype)[at[known]]
        return counts, types, mass

    def level(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Level of each pair in the filter, 0 if it was not seen."""
        out = np.zeros(len(token), dtype=np.int64)
        part = part_of(before, token, self.parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(self.parts + 1))
        pairs = words.chain(before, token)
        for block in self.filter:
            for number, packed in block:
                bits = np.frombuffer(packed, np.uint8)
                at = order[edges[number] : edges[number + 1]]
                for q in range(1, TOP_LEVEL):
                    held = np.ones(len(at), dtype=bool)
                    for place in probes(pairs[at], q, U(8 * len(bits))):
                        held &= (bits[place >> U(3)] >> (U(7) - (place & U(7))).astype(np.uint8)) & 1 == 1
                    at = at[held]
                    if not len(at):
                        break
                    out[at] = q
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        token, before, bounds = tokens(texts)
        different, own = np.unique(np.append(token, START), return_inverse=True)
        counts, types, mass = self.look_up(different)
        previous = np.append(own[-1:], own[:-2])
        previous[bounds[:-1]] = own[-1]
        own = own[:-1]
        share = (counts + 0.5) / (self.n + 0.5 * (self.different + 1))
        p = share[own]
        base = np.log10(p)
        able = np.flatnonzero((counts[own] > 0) & (mass[previous] > 0))
        c = np.zeros(len(token))
        c[able] = STANDS_FOR[self.level(before[able], token[able])]
        total = mass[previous]
        seen = total > 0
        left = self.discount * types[previous][seen] / total[seen]
        p[seen] = np.maximum(c[seen] - self.discount, 0) / total[seen] + left * p[seen]
        first = bounds[:-1]
        return {
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((counts[own] > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), self.n),
            "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(p), first),
        }


def with_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, token counts and log10 probabilities of every row."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                found = model.score(piece.column(1))
                yield pa.RecordBatch.from_arrays([piece.column(0), *(pa.array(found[n]) for n in names)], names=["key", *names])

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def held_out(key: Column) -> Column:
    """One in five keys, by the checksum of its text form."""
    return F.crc32(key.cast("string")) % 5 == 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the four fifths that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = Model(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return with_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
