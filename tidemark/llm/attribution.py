"""Token counts for each section of a text, from one encoding of the whole text.

Counting sections apart gives other numbers than the text really has, because
tokens reach across section borders. Here each text is encoded once, the span
of every token is kept, and the spans are joined to the sections' intervals.

The rule for tokens that cross a border: a token belongs to the section that
its first byte lies in. So every token counts once, and the sections' counts add
up to the count of the whole text. `n_crossing` tells how many of a section's
tokens end in a later one.

Defined results: a null or empty text has one empty section without tokens.
Repeated rows are counted each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tokens, words

SECTION = "section: bigint, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint"


def paragraph_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every line that holds a word, and of every text; blank lines go with the line before."""
    starts, _ = words.word_spans(data, bounds)
    breaks = np.concatenate((np.flatnonzero(data == 10) + 1, bounds[1:-1]))
    breaks.sort()
    first = np.zeros(len(data) + 1, dtype=bool)
    if len(starts):
        # The last line start at or before each word that begins a line.
        line = np.searchsorted(breaks, starts, side="right")
        new = np.flatnonzero(np.diff(line, prepend=-1))
        first[np.where(line[new] > 0, breaks[line[new] - 1], 0)] = True
    first[bounds] = True
    return np.flatnonzero(first[: len(data)])


def attribute(data: np.ndarray, bounds: np.ndarray, sections: np.ndarray, sizes: np.ndarray, token_bounds: np.ndarray):
    """Per section: start and end in code points of its text, tokens, crossing tokens; and the text it is in.

    `sections` has the first byte of every section, `sizes` the bytes of every token.
    """
    ends = np.append(sections[1:], len(data))
    owner = np.searchsorted(bounds, sections, side="right") - 1
    token_end = np.cumsum(sizes)
    token_start = token_end - sizes
    home = np.searchsorted(sections, token_start, side="right") - 1
    count = np.bincount(home, minlength=len(sections))
    crossing = np.bincount(home[token_end > ends[home]], minlength=len(sections)) if len(home) else count
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    base = points[bounds[owner]]
    return owner, points[sections] - base, points[ends] - base, count, crossing


def with_sections(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """For each row its key, `n_tokens`, and `sections`: number, span and token counts of each paragraph."""
    path = vocabulary or tokens.vocabulary_file()
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    names = ["section", "start", "end", "n_tokens", "n_crossing"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path)
        for batch in batches:
            for piece in words.slices(batch, "text"):
                data, bounds = words.text_bytes(piece.column(1))
                ids, token_bounds = encoder.encode(piece.column(1))
                sections = paragraph_starts(data, bounds)
                owner, *columns = attribute(data, bounds, sections, encoder.sizes[ids], token_bounds)
                # A text without bytes has no first byte to start a section at.
                empty = np.flatnonzero(np.diff(bounds) == 0)
                order = np.argsort(np.concatenate((owner, empty)), kind="stable")
                owner = np.concatenate((owner, empty))[order]
                columns = [np.concatenate((c, np.zeros(len(empty), np.int64)))[order] for c in columns]
                offsets = np.searchsorted(owner, np.arange(piece.num_rows + 1))
                columns = [np.arange(len(owner)) - offsets[owner], *columns]
                rows = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)
                listed = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.diff(token_bounds)), listed], names=["key", "n_tokens", "sections"]
                )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_tokens long, sections array<struct<{SECTION}>>").withColumnRenamed("key", key)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every paragraph of every document: one row per paragraph."""
    counted = with_sections(spark.read.parquet(f"{folder}/documents.parquet"))
    return counted.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline("sections"))
