"""Words of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D; A-Z count as a-z. Each word gets a polynomial hash over random
64-bit byte values, so equal words have equal hashes on every machine and
different words differ except with a chance near 2**-60.

Every function takes texts as an Arrow string array. A null counts as an
empty text. Memory stays near ten bytes for each byte of text, whatever the
length of a single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
MIX_A, MIX_B = U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB)
ROOT = 0x9E3779B97F4A7C15 | 1
BLOCK = 1 << 18
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = (x ^ (x >> U(30))) * MIX_A
    x = (x ^ (x >> U(27))) * MIX_B
    return x ^ (x >> U(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U) * U(ROOT))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: Byte values that tell A-Z from a-z, that don't, and that also pass over ASCII punctuation.
EXACT, LOWER, LETTERS = _byte_values(False), _byte_values(True), _byte_values(True)
LETTERS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if size not in _powers:
        both = []
        for base in (ROOT, pow(ROOT, -1, 1 << 64)):
            steps = np.full(size, base, dtype=U)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[size] = (both[0], both[1])
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts in them (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, blanks: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses a text boundary. `blanks` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = blanks[data]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = ~blank[edges]
    last[edges - 1] = ~blank[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER) -> np.ndarray:
    """Hash of each span; spans are sorted and don't overlap."""
    out = np.empty(len(starts), dtype=U)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        size = int(ends[upto - 1] - base)
        up, down = power_tables(BLOCK) if size <= BLOCK else power_tables(1 << size.bit_length())
        sums = np.zeros(size + 1, dtype=U)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(out)


def hashed_words(texts: pa.Array, values: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text (one more at the end)."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends, values), np.searchsorted(starts, bounds)


def chain(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a word sequence from the hash of all but its last word and that word's hash."""
    return mix(before * U(ROOT) + word)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers start, start + 1, ... of each range in turn."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item the number of the text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about `most` bytes; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
