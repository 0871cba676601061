"""Quality rules: text statistics and compression bands.

A text that says the same thing again and again compresses far better than
prose of its length, and noise compresses far worse. Both are judged by the
ratio of plain to zstandard-compressed bytes, for the whole text and for
fixed chunks of it. The limits depend on the length, because a short text
gives the compressor little to refer back to.

Defined results: a null or empty text has no words and fails. Repeated rows
are judged alike, each on its own. Columns other than the id and the text play
no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import words

U = np.uint64
#: Texts up to so many bytes, and the lowest and highest ratio allowed for them. The lowest is just under what
#: prose reaches at the short end of each step. Words of random letters and digits stay below it at every length,
#: those of random small letters only above some 3 kB: shorter ones compress as well as some prose.
WHOLE_BANDS = (
    (384, 1.18, 3.0), (512, 1.25, 3.0), (768, 1.31, 4.0), (1024, 1.4, 4.0), (1536, 1.44, 4.0), (2048, 1.52, 4.0),
    (3072, 1.64, 5.0), (4096, 1.71, 5.0), (8192, 1.82, 5.0), (65536, 1.9, 6.0), (1 << 62, 1.9, 8.0),
)
CHUNK_BYTES = 4096
#: The same for a full chunk, and the share of chunks that may lie outside.
CHUNK_BAND = (1.8, 5.0)
CHUNK_SHARE = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "whole_ratio double, odd_chunks double, base_failed boolean, kept boolean"
)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _duplicates(keys: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Per text, how many keys equal an earlier key of the same text."""
    own = words.mix(keys ^ words.mix(owner.astype(U) + U(1)))
    _, first = np.unique(own, return_index=True)
    return np.bincount(owner, minlength=count) - np.bincount(owner[first], minlength=count)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray, window: int = 3) -> np.ndarray:
    """Per text, the words inside windows of three words that occur twice or more in it."""
    count = len(bounds) - 1
    if len(hashes) < window:
        return np.zeros(count, dtype=np.int64)
    owner = words.owners(bounds)
    own = owner[: 1 - window] == owner[window - 1 :]
    at = np.flatnonzero(own)
    key = words.mix(owner[at].astype(U) + U(1))
    for k in range(window):
        key = words.chain(key, hashes[at + k])
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    hit = np.zeros(len(hashes), dtype=bool)
    for k in range(window):
        hit[at + k] = True
    return np.bincount(owner[hit], minlength=count)


def _compression(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ratio of each whole text, and the share of its full chunks outside the chunk band."""
    packer = zstandard.ZstdCompressor(level=3)
    view = memoryview(np.ascontiguousarray(data))
    whole, odd = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if start == end:
            continue
        whole[i] = (end - start) / len(packer.compress(view[start:end]))
        chunks = range(start, end - CHUNK_BYTES + 1, CHUNK_BYTES)
        if len(chunks):
            ratios = (CHUNK_BYTES / len(packer.compress(view[c : c + CHUNK_BYTES])) for c in chunks)
            odd[i] = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in ratios) / len(chunks)
    return whole, odd


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All figures and the verdict for an Arrow array of texts."""
    data, bounds = words.text_bytes(texts)
    count = len(bounds) - 1
    starts, ends = words.word_spans(data, bounds)
    firsts = np.searchsorted(starts, bounds)
    hashes = words.span_hashes(data, starts, ends, words.EXACT)
    letters = ~words.BLANK[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_first = np.zeros(len(data) + 1, dtype=bool)
    line_first[bounds[:-1]] = line_first[breaks + 1] = True
    line_start = np.flatnonzero(line_first[: len(data)])
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_owner = np.searchsorted(bounds, line_start, side="right") - 1
    lines = words.span_hashes(data, line_start, line_end, words.EXACT)

    out = {
        "n_words": np.diff(firsts),
        "word_chars": _per_text(letters, bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": _duplicates(lines, line_owner, count),
        "n_repeat_words": _repeated_words(hashes, firsts),
    }
    out["whole_ratio"], out["odd_chunks"] = _compression(data, bounds)
    limits = np.array(WHOLE_BANDS)
    band = np.searchsorted(limits[:, 0], np.diff(bounds))
    fits = (out["whole_ratio"] >= limits[band, 1]) & (out["whole_ratio"] <= limits[band, 2])
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"]
    )
    out["kept"] = ~out["base_failed"] & fits & (out["odd_chunks"] <= CHUNK_SHARE)
    return out


def with_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all but the text unless given) of every row, with the figures and the verdict.

    A kept column that has the name of a figure is replaced by the figure.
    """
    figures = [part.split()[0] for part in SCHEMA.split(", ")]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in figures and (keep is not None or c != text)]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_measured_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + [SCHEMA])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "_measured_text", 4 << 20):
                found = measure(piece.column(piece.num_columns - 1))
                columns = piece.columns[:-1] + [pa.array(found[name]) for name in figures]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *figures])

    return source.mapInArrow(run, schema)


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that pass, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, text, 4 << 20):
                yield piece.filter(pa.array(measure(piece.column(at))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: its statistics, the basic rules and the compression bands."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_quality(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "whole_ratio", "odd_chunks",
    )
