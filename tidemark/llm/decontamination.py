"""Benchmark decontamination: passages of texts that are close to a benchmark item.

Closeness is the edit distance in words, blind to case and ASCII punctuation: a
passage leaks an item if at most a fifth of the item's words were changed.

1. A passage with so few changes still holds three of the item's words in a row (two
   if the item has five, all if it has fewer), so windows of the item's size are opened
   only where a text has such a run.
2. The random walk of Chakraborty, Goldenberg and Koucky maps every window and item
   to a longer sequence in which edit distance becomes Hamming distance.
   Repeated walks and samples of positions then select likely pairs: two that
   agree on all positions of a sample.
3. Each likely pair is aligned exactly.

The items are read in blocks of bounded size, and each block is held against all
texts.

Defined results: null and empty texts leak nothing. Items of fewer than five words
are found where they occur unchanged, and items without a word are passed over. Equal
items each give a row, and so does every place of an item in a text; of places that
overlap, the one with the fewest changes counts.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import words

U = np.uint64
MOST_CHANGED = 0.2
#: Random walks, samples from each, and positions in a sample.
WALKS, SAMPLES, POSITIONS = 4, 16, 2
BLOCK_WORDS = 1_000_000


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word that has a letter or digit, and where each text's words begin."""
    data, bounds = words.text_bytes(texts)
    starts, ends = words.word_spans(data, bounds)
    hashes = words.span_hashes(data, starts, ends, words.LETTERS)
    real = hashes != 0
    return hashes[real], starts[real], ends[real], np.searchsorted(starts[real], bounds)


def run_length(size: int) -> int:
    """How many words in a row a leaked passage surely shares with an item of `size` words."""
    return 2 if size == 5 else min(size, 3)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every `length` words in a row."""
    key = hashes[: max(0, len(hashes) - length + 1)]
    for k in range(1, length):
        key = words.chain(key, hashes[k : len(hashes) - length + 1 + k])
    return key


class Runs:
    """The runs of one length in some items, by hash, with the size of their item and their place in it."""

    def __init__(self, items: list[np.ndarray], length: int):
        self.length = length
        sizes = np.array([len(w) for w in items])
        keys = np.concatenate([runs(w, length) for w in items])
        counts = sizes - length + 1
        item = np.repeat(np.arange(len(items)), counts)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.sizes, self.places = keys[order], sizes[item][order], place[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[keys >> U(42)] = True

    def windows(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and text of the windows that these runs suggest."""
        key = runs(hashes, self.length)
        at = np.flatnonzero(self.maybe[key >> U(42)])
        low, high = np.searchsorted(self.keys, key[at]), np.searchsorted(self.keys, key[at], side="right")
        n = high - low
        hit = words.ranges(low, n)
        at = np.repeat(at, n)
        owner = np.searchsorted(bounds, at, side="right") - 1
        within = at + self.length <= bounds[owner + 1]
        at, hit, owner = at[within], hit[within], owner[within]
        size = self.sizes[hit]
        start = np.clip(at - self.places[hit], bounds[owner], np.maximum(bounds[owner], bounds[owner + 1] - size))
        return start, size, owner


def sample_keys(rows: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For every sample of every random walk, a key of each row's size and of what its walk noted at the sampled steps.

    Rows hold `sizes` words and then zeros. At every step a walk notes its word, then stays or goes on as that
    word's hash says. The end of a walk is mostly past the row, so samples come from its first two thirds.
    """
    line, last = np.arange(len(rows)), 3 * rows.shape[1]
    padded = np.column_stack((rows, np.zeros(len(rows), dtype=U)))
    noted = np.empty((last, len(rows)), dtype=U)
    for number in range(WALKS):
        at = np.zeros(len(rows), dtype=np.int64)
        for step in range(last):
            word = noted[step] = padded[line, at]
            at = np.minimum(at + (words.mix(word + U(1 + step + (number << 20))) & U(1)).astype(np.int64), sizes)
        for chosen in np.random.default_rng(number).random((SAMPLES, POSITIONS)):
            key = sizes.astype(U)
            for share in chosen:
                key = words.chain(key, noted[(share * 2 * sizes).astype(np.int64), line])
            yield key


def align(regions: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least edit distance of each item to any part of its region, and that part's start and end."""
    unit = 1 << 20  # a cell holds the distance and, below it, where the part starts
    width = regions.shape[1]
    slope = np.arange(width + 1) * unit
    row = np.tile(np.arange(width + 1), (len(regions), 1))
    for k in range(items.shape[1]):
        cost = (regions != items[:, k : k + 1]) * unit
        after = row + unit
        after[:, 1:] = np.minimum(after[:, 1:], row[:, :-1] + cost)
        row = np.minimum.accumulate(after - slope, axis=1) + slope
    end = np.argmin(row, axis=1)
    best = row[np.arange(len(row)), end]
    return best // unit, best % unit, end


class Items:
    """A block of benchmark items, ready to be held against texts."""

    def __init__(self, rows: list[tuple[int, np.ndarray]]):
        self.numbers = np.array([n for n, _ in rows], dtype=np.int64)
        self.words = [w for _, w in rows]
        self.sizes = np.array([len(w) for w in self.words])
        lengths = [run_length(n) for n in self.sizes.tolist()]
        self.runs = [Runs([w for w, n in zip(self.words, lengths) if n == length], length) for length in sorted(set(lengths))]
        padded = np.zeros((len(rows), self.sizes.max()), dtype=U)
        for i, own in enumerate(self.words):
            padded[i, : len(own)] = own
        self.samples = [(np.sort(k), np.argsort(k)) for k in sample_keys(padded, self.sizes)]

    def windows(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and text of every window that a run of an item's words suggests."""
        start, size, owner = map(np.concatenate, zip(*(r.windows(hashes, bounds) for r in self.runs)))
        if len(start):
            _, one = np.unique(start * (int(self.sizes.max()) + 1) + size, return_index=True)
            start, size, owner = start[one], size[one], owner[one]
        return start, size, owner

    def likely_pairs(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items of one size that agree on a whole sample of some walk."""
        found = [np.zeros(0, dtype=np.int64)]
        for key, (known, order) in zip(sample_keys(rows, sizes), self.samples):
            low = np.searchsorted(known, key)
            n = np.searchsorted(known, key, side="right") - low
            found.append(np.repeat(np.arange(len(key)), n) * len(order) + order[words.ranges(low, n)])
        pairs = np.sort(np.concatenate(found))
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.sizes))

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Text, first word, word after the last, item, distance and the item's words, for every place of an item."""
        hashes, _, _, bounds = letters(texts)
        start, size, owner = self.windows(hashes, bounds)
        places: dict[tuple[int, int], set[tuple]] = {}
        for part in np.array_split(np.arange(len(start)), 1 + len(start) // 20_000) if len(start) else ():
            rows = _cut(hashes, bounds, start[part], owner[part], int(size[part].max()))
            rows[np.arange(rows.shape[1]) >= size[part][:, None]] = 0
            window, item = self.likely_pairs(rows, size[part])
            window = part[window]
            for length in np.flatnonzero(np.bincount(size[window])).tolist() if len(window) else ():
                same = size[window] == length
                w, i, spare = window[same], item[same], int(MOST_CHANGED * length)
                first = start[w] - spare
                regions = _cut(hashes, bounds, first, owner[w], length + 2 * spare)
                distance, begin, end = align(regions, np.stack([self.words[k] for k in i]))
                for k in np.flatnonzero(distance <= spare).tolist():
                    pair = int(owner[w[k]]), int(i[k])
                    places.setdefault(pair, set()).add((int(distance[k]), int(first[k] + begin[k]), int(first[k] + end[k])))
        for (text, item), found in sorted(places.items()):
            for distance, begin, end in apart(found):
                yield text, begin, end, int(self.numbers[item]), distance, int(self.sizes[item])


def apart(places: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Places (distance, begin, end) that don't overlap, those with the least distance first."""
    starts: list[int] = []
    kept: list[tuple[int, int, int]] = []
    for place in sorted(places):
        at = bisect(starts, place[1])
        if (at == 0 or kept[at - 1][2] <= place[1]) and (at == len(kept) or place[2] <= kept[at][1]):
            starts.insert(at, place[1])
            kept.insert(at, place)
    return kept


def _cut(hashes: np.ndarray, bounds: np.ndarray, start: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """`size` words from each start; places outside the text hold 0."""
    at = start[:, None] + np.arange(size)
    inside = (at >= bounds[owner][:, None]) & (at < bounds[owner + 1][:, None])
    return np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], U(0))


def item_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[tuple[list, Items]]:
    """The keys of the items and the items themselves, in blocks of at most BLOCK_WORDS words or one item."""
    held, keys, total = [], [], 0
    for name, value in benchmark.select(key, text).where(F.col(text).isNotNull()).toLocalIterator():
        own = letters(pa.array([value]))[0]
        if not len(own):
            continue
        if held and total + len(own) > BLOCK_WORDS:
            yield keys, Items(held)
            held, keys, total = [], [], 0
        held.append((len(keys), own))
        keys.append(name)
        total += len(own)
    if held:
        yield keys, Items(held)


def leaked(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per place where a text leaks an item: key, item_id, span in code points, changed words, words of the item."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind, item_kind = source.schema["key"].dataType.simpleString(), dict(benchmark.dtypes)["item_id"]
    schema = f"key {kind}, item_id {item_kind}, start long, end long, distance long, item_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for names, items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((names, items))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, items = shared.value
            for batch in batches:
                for piece in words.slices(batch, "text", 4 << 20):
                    rows = list(items.leaks(piece.column(1)))
                    if rows:
                        owner, first, last, item, distance, size = map(np.array, zip(*rows))
                        data, bounds = words.text_bytes(piece.column(1))
                        _, starts, ends, _ = letters(piece.column(1))
                        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
                        base = points[bounds[owner]]
                        columns = [points[starts[first]] - base, points[ends[last - 1]] - base, distance, size]
                        yield pa.RecordBatch.from_arrays(
                            [piece.column(0).take(pa.array(owner)), pa.array([names[i] for i in item]), *map(pa.array, columns)],
                            names=["key", "item_id", "start", "end", "distance", "item_words"],
                        )

        found = found.union(source.mapInArrow(run, schema))
    return found.withColumnRenamed("key", key)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows that leak no benchmark item, with all their columns."""
    at, schema = docs.columns.index(text), docs.schema
    for _, items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in words.slices(batch, text, 4 << 20):
                    clean = np.ones(piece.num_rows, dtype=bool)
                    clean[[row[0] for row in shared.value.leaks(piece.column(at))]] = False
                    yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that is close to a benchmark item."""
    return leaked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
