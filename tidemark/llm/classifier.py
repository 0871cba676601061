"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, which keep most
of them at zero. Features are the words and word pairs of the text, hashed into
a fixed number of weights, and one for a word that repeats the word before it.
Each counts by its share of the text, so length alone does not move a score. A
score is then a sparse dot product.

Learning takes a bounded sample of labelled rows (`most_rows`, chosen by the
hash of their id) dealt to a few learners whose weights are averaged. Scoring
covers every row.

Defined results: a null or empty text gets the score of the bias alone. Labels
that are null or belong to no document are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import words

U = np.uint64
BITS = 18
SCALE = 20.0
LEARNERS = 6
MOST_ROWS = 24_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.1
BIAS, REPEAT = 0, 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight number and value of every n-gram of every text, and the text it belongs to."""
    hashes, bounds = words.hashed_words(texts, words.EXACT)
    owner = words.owners(bounds)
    pair = owner[1:] == owner[:-1]
    pairs = words.chain(hashes[:-1], hashes[1:])
    pairs = np.where(hashes[:-1] == hashes[1:], U(0), pairs)
    index = np.concatenate((hashes, pairs[pair])) >> U(64 - BITS)
    index = np.maximum(index.astype(np.int64), REPEAT)
    owner = np.concatenate((owner, owner[1:][pair]))
    size = np.maximum(np.diff(bounds), 1)
    return index, SCALE / size[owner], owner


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    index, value, owner = features(texts)
    total = np.bincount(owner, weights=weights[index] * value, minlength=len(texts)) + weights[BIAS]
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after several passes over the texts in a fixed shuffled order."""
    index, value, owner = features(texts)
    order = np.lexsort((index, owner))
    index, value, owner = index[order], value[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(index) != 0) | (np.diff(owner) != 0)))) if len(index) else order
    value = np.add.reduceat(value, first) if len(first) else value
    index, owner = index[first], owner[first]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    slope, spread = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def current(at: np.ndarray) -> np.ndarray:
        z = slope[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(spread[at])) / ALPHA + L2))

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for i in shuffle.permutation(len(texts)).tolist():
            at = np.concatenate(([BIAS], index[bounds[i] : bounds[i + 1]]))
            x = np.concatenate(([1.0], value[bounds[i] : bounds[i + 1]]))
            weight = current(at)
            error = 1 / (1 + np.exp(-np.clip(weight @ x, -35, 35))) - labels[i]
            step = error * x
            wider = spread[at] + step * step
            slope[at] += step - (np.sqrt(wider) - np.sqrt(spread[at])) / ALPHA * weight
            spread[at] = wider
    return current(np.arange(1 << BITS))


def fit(labelled: DataFrame, learners: int = LEARNERS) -> np.ndarray:
    """Weights learned from rows of (text, label), a bounded number of them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        weights = learn(table["text"].combine_chunks(), table["label"].to_numpy().astype(float))
        return pa.table({"n": [table.num_rows], "weights": [weights.astype(np.float32).tobytes()]})

    # Groups, not partitions: the number of learners, and so the weights, don't depend on the session's settings.
    dealt = labelled.select("text", "label", "place").groupBy(F.pmod("place", F.lit(learners)))
    found = dealt.applyInArrow(run, "n long, weights binary").collect()
    if not found:
        return np.zeros(1 << BITS)
    return np.average([np.frombuffer(r["weights"], np.float32) for r in found], axis=0, weights=[r["n"] for r in found])


def sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", most_rows: int = MOST_ROWS) -> DataFrame:
    """At most `most_rows` labelled texts. The chosen labels have a bounded size, so they go to the texts."""
    place = F.xxhash64(key)
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("label_key"), F.col(label).alias("label"), place.alias("place"))
        .orderBy("place", "label")
        .limit(most_rows)
    )
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("key") == F.col("label_key")).select("text", "label", "place")


def with_scores(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and score of every row."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text"):
                found = scores(piece.column(1), shared.value)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(found)], names=["key", "score"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; one in five ids is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = fit(sample(docs, labels.where(~held_out), "quality"))
    return with_scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
