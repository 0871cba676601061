"""Similarity join of texts by the Jaccard similarity of their word shingles.

1. Texts with the same set of shingles are folded into one.
2. The others are gathered into families: min-hash keys over several shingles
   each put texts together that may be similar, and families are the connected
   components of those keys. A pair with a similarity of 0.85 has no key in common
   with a chance of about 1e-8 (0.8: 5e-6), and more similar pairs with less.
3. In a family, similar texts form groups, and a matrix holds each group's union
   of shingles. A text's overlap with the union bounds its overlap with each
   member, so only groups that pass the bound are opened and compared exactly.
   A family too large for one task is dealt into blocks, and every pair of
   blocks is joined.

Defined results: a null or blank text has no shingles and links with nothing. A
text shorter than a shingle counts as one. Repeated ids count as one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import staging, words
from tidemark.llm.components import components

U = np.uint64
SHINGLE = 4
PERCENT = 85
#: Keys per text, and min-hashes in each key.
KEYS, ROWS = 40, 6
#: Shingles that one side of a task holds at most, apart from a single longer text.
BLOCK = 1_500_000
#: Texts in a group of the matrix.
GROUP = 32
SEEDS = words.mix(np.arange(1, KEYS * ROWS + 1, dtype=U)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different shingles of each text in a row, and where each text's begin (one more at the end)."""
    hashes, bounds = words.hashed_words(texts)
    count = np.diff(bounds)
    owner = words.owners(bounds)
    at = np.flatnonzero(np.arange(len(hashes)) + size <= bounds[1:][owner])
    keys = hashes[at]
    for k in range(1, size):
        keys = words.chain(keys, hashes[at + k])
    own = owner[at]
    for i in np.flatnonzero((count > 0) & (count < size)).tolist():
        key = U(count[i])
        for h in hashes[bounds[i] : bounds[i + 1]]:
            key = words.chain(np.array([key]), h)[0]
        keys, own = np.append(keys, key), np.append(own, i)
    order = np.lexsort((keys, own))
    keys, own = keys[order], own[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (np.diff(own) != 0) | (keys[1:] != keys[:-1])
    keys, own = keys[new], own[new]
    return keys, np.searchsorted(own, np.arange(len(texts) + 1))


def min_hash_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """KEYS numbers for each non-empty text; each joins the least values of ROWS hash functions."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, KEYS), dtype=U)
    if len(filled):
        low, high = keys.astype(np.uint32), (keys >> U(32)).astype(np.uint32)
        for k in range(KEYS):
            joined = np.full(len(filled), k + 1, dtype=U)
            for seed in SEEDS[k * ROWS : (k + 1) * ROWS]:
                value = (low ^ (high * seed)) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
                value *= seed
                joined = words.chain(joined, np.minimum.reduceat(value, bounds[filled]).astype(U))
            out[filled, k] = joined
    return out


def outlines(docs: DataFrame, key: str, text: str, size: int = SHINGLE) -> DataFrame:
    """Per row: id, number of shingles, a digest of the set, and the keys."""
    source = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", 2 << 20):
                keys, bounds = shingle_sets(piece.column(1), size)
                sums = [np.concatenate((np.zeros(1, U), np.cumsum(words.mix(keys ^ U(s))))) for s in (1, 2)]
                digest = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(piece.num_rows + 1, dtype=np.int32) * KEYS),
                    pa.array(min_hash_keys(keys, bounds).ravel().view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.diff(bounds)), *digest, listed], names=["id", "n", "d1", "d2", "keys"]
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n long, d1 long, d2 long, keys array<long>")


def join_blocks(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int = PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs between two lists of sets, or within one, as arrays of positions.

    The sets of `right` (or `left`) form groups in order of size. `union` is a group's row of the
    token-group matrix: which of the block's tokens occur in any of its sets.
    """
    sets = left if right is None else left + right
    sizes = np.array([len(s) for s in sets])
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    split = 0 if right is None else len(left)
    asking = np.arange(len(left))
    members = np.arange(split, len(sets))
    members = members[np.argsort(sizes[members], kind="stable")]
    query_tokens, query_bounds = ids[: bounds[len(left)]], bounds[: len(left)]
    place = np.full(len(tokens), -1)
    for first in range(0, len(members), GROUP):
        group = members[first : first + GROUP]
        held = np.concatenate([ids[bounds[m] : bounds[m + 1]] for m in group])
        union = np.zeros(len(tokens), dtype=bool)
        union[held] = True
        overlap = np.add.reduceat(union[query_tokens], query_bounds, dtype=np.int64)
        # 100 * both >= percent * either, so both sizes and the overlap have to reach percent of the larger.
        able = (100 * overlap >= percent * sizes[asking]) & (100 * overlap >= percent * sizes[group[0]])
        able &= (100 * sizes[asking] >= percent * sizes[group[0]]) & (percent * sizes[asking] <= 100 * sizes[group[-1]])
        open_ = asking[able]
        if not len(open_):
            continue
        own = np.flatnonzero(union)
        place[own] = np.arange(len(own))
        matrix = np.zeros((len(group), len(own)), dtype=np.float32)
        matrix[np.repeat(np.arange(len(group)), sizes[group]), place[held]] = 1
        most = max(1, 4_000_000 // len(own))
        for at in range(0, len(open_), most):
            some = open_[at : at + most]
            asked = np.concatenate([ids[bounds[q] : bounds[q + 1]] for q in some])
            row = np.repeat(np.arange(len(some)), sizes[some])
            inside = union[asked]
            other = np.zeros((len(some), len(own)), dtype=np.float32)
            other[row[inside], place[asked[inside]]] = 1
            both = np.rint(other @ matrix.T).astype(np.int64)
            either = sizes[some][:, None] + sizes[group][None, :] - both
            q, g = np.nonzero(100 * both >= percent * either)
            yield some[q], group[g]


def forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of `count` positions the least one it is linked with through any of the pairs."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            differ = ra != rb
            if not differ.any():
                break
            a, b = a[differ], b[differ]
            np.minimum.at(root, np.maximum(ra, rb)[differ], np.minimum(ra, rb)[differ])
            while (root[root] != root).any():
                root = root[root]
    return root


def links(texts: DataFrame, families: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Links (a, b) that connect whatever is similar within each family.

    `texts` has id and text, `families` has id, family and blocks: how many blocks its family is dealt into.
    """
    dealt = texts.join(families, "id").select("id", "text", "family", "blocks")
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", 4 << 20):
                keys, bounds = shingle_sets(piece.column(1), size)
                packed = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield piece.set_column(1, "text", pa.array(packed, pa.binary()))

    kind = dict(dealt.dtypes)["id"]
    sets = dealt.mapInArrow(cut, f"id {kind}, text binary, family {kind}, blocks int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Block i meets itself and every other block: task (i, j) holds both, i <= j.
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda j: F.struct(F.least(j, F.col("block")).alias("i"), F.greatest(j, F.col("block")).alias("j")),
    )
    tasks = sets.withColumn("block", block).withColumn("task", F.explode(others))
    tasks = tasks.select("id", "text", "family", "block", F.col("task.i").alias("i"), F.col("task.j").alias("j"))
    tasks = tasks.repartition(parts, "family", "i", "j").sortWithinPartitions("family", "i", "j", "block", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        now = None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j", "block", "id", "text"))):
                if row[:3] != now:
                    yield from linked(now, held)
                    held, now = [], row[:3]
                held.append(row[3:])
        yield from linked(now, held)

    def linked(task, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if len(held) < 2:
            return
        sets = [np.frombuffer(s, dtype=U) for _, _, s in held]
        left = sum(block == task[1] for block, _, _ in held)
        if task[1] != task[2] and left in (0, len(held)):
            return
        pairs = join_blocks(sets, None, percent) if task[1] == task[2] else join_blocks(sets[:left], sets[left:], percent)
        root = forest(len(held), pairs)
        a = np.flatnonzero(root != np.arange(len(held)))
        if len(a):
            ids = pa.array([i for _, i, _ in held])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(root[a]))], names=["a", "b"])

    return tasks.mapInArrow(compare, f"a {kind}, b {kind}")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """For each row its key, `n_shingles`, and `component_id`: the least key that links reach from it."""
    outline = staging.written(outlines(docs, key, text, size), "outlines")
    same = outline.where("n > 0").groupBy("n", "d1", "d2")
    firsts = same.agg(F.min("id").alias("first"))
    copies = outline.where("n > 0").join(firsts, ["n", "d1", "d2"])
    copies = staging.written(copies.select("id", "first", "n", F.when(F.col("id") == F.col("first"), F.col("keys")).alias("keys")), "copies")

    shared = copies.where("keys is not null").select("id", F.explode("keys").alias("k"))
    meeting = shared.groupBy("k").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    family = components(shared.join(meeting.select("k", "least"), "k").select("id", "least"), "id", "least")
    family = family.select(F.col("node").alias("id"), F.col("root").alias("family"))
    family = family.union(family.select(F.col("family").alias("id"), "family").distinct())
    sized = family.join(copies.where("id = first").select("id", "n").distinct(), "id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    families = staging.written(sized.select("id", "family").join(blocks, "family").select("id", "family", "blocks"), "families")

    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    found = links(texts, families, percent, size).union(copies.where("id != first").select("id", "first"))
    roots = components(found, "a", "b")
    return (
        outline.select("id", "n")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
    )


def one_of_each(docs: DataFrame, text: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """The rows, with all their columns, but of each group of similar texts only the first in the table.

    Rows are told apart by their place, so repeated and missing ids don't matter. For that `docs`
    has to be a stored table, which gives its rows in the same order each time it is read.
    """
    place = "_place"
    while place in docs.columns:
        place += "_"
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    others = similar_groups(placed, place, text, percent, size).where(F.col(place) != F.col("component_id"))
    return placed.join(others.select(place), place, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 85 percent alike."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
