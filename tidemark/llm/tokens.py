"""Token ids of whole texts with a byte-level vocabulary.

In a byte-level vocabulary no token reaches from the end of a word into the
blank after it, so blanks plus the word behind them always give the same
tokens. A batch of texts is therefore cut into such pieces, each different
piece is encoded once, and the texts are put together from the results. The ids
equal those of encoding each whole text in one go.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm import words

#: How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blanks beyond ASCII: texts that hold one are encoded whole, since it may join with a blank behind it.
WIDE_BLANKS = "[\u0085   -     　]"


#: Bytes that a vocabulary file writes as themselves; the others are written as the letters from U+0100 on.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes Arrow arrays of texts; `sizes` has the bytes of each token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        #: Texts that hold one of these are encoded whole, for they are tokens of their own.
        self.added = [token["content"] for token in vocabulary["added_tokens"]]
        letters = {chr(b): b for b in SHOWN}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(SHOWN)))}
        ranks = {
            bytes(map(letters.__getitem__, token)): rank
            for token, rank in vocabulary["model"]["vocab"].items()
            if token not in self.added
        }
        self.library = Tokenizer.from_file(path)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        ranks |= {token["content"].encode(): token["id"] for token in vocabulary["added_tokens"]}
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _merged(self, text: str) -> np.ndarray:
        """As `whole`, for texts without added tokens, and several times as fast."""
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them (one more at the end)."""
        wide = pc.match_substring_regex(texts, WIDE_BLANKS)
        for token in self.added:
            wide = pc.or_(wide, pc.match_substring(texts, token))
        wide = pc.fill_null(wide, False)
        apart = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
        plain = pc.if_else(wide, "", texts) if len(apart) else texts
        ids, bounds = self._by_piece(*words.text_bytes(plain))
        if not len(apart):
            return ids, bounds
        own = {int(i): self.whole(texts[int(i)].as_py()) for i in apart}
        parts = [own[i] if i in own else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def _by_piece(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        _, ends = words.word_spans(data, bounds)
        # A piece ends where a word or a text ends.
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[ends] = cut[bounds] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        keys = words.span_hashes(data, starts, ends, words.EXACT)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        # A line break before each piece keeps it apart from the one before; it is a token of its own
        # unless blanks follow, so pieces that begin with a blank go without.
        # Pieces of blanks alone, at the end of a text, would run into the blanks of the next: each is encoded by itself.
        blank = words.BLANK[data[starts[first]]]
        bare = words.BLANK[data[ends[first] - 1]]
        ids, sizes = [], np.zeros(len(first), dtype=np.int64)
        for k in np.flatnonzero(bare).tolist():
            found = self._merged(data[starts[first[k]] : ends[first[k]]].tobytes().decode())
            sizes[k] = len(found)
            ids.append(([k], found))
        for members, lead in ((np.flatnonzero(blank & ~bare), 0), (np.flatnonzero(~blank), 1)):
            if not len(members):
                continue
            spans = np.column_stack((starts[first[members]], ends[first[members]]))
            text = _joined(data, spans, lead)
            found = self._merged(text.tobytes().decode())
            places = np.concatenate(([0], np.cumsum(self.sizes[found])))
            edges = np.searchsorted(places, np.concatenate(([0], np.cumsum(spans[:, 1] - spans[:, 0] + lead))))
            sizes[members] = np.diff(edges) - lead
            if lead:
                found = np.delete(found, edges[:-1])
            ids.append((members, found))
        order = np.concatenate([members for members, _ in ids])
        offsets = np.zeros(len(first), dtype=np.int64)
        offsets[order] = np.cumsum(sizes[order]) - sizes[order]
        pool = np.concatenate([found for _, found in ids])
        out = pool[words.ranges(offsets[which], sizes[which])]
        ends_at = np.concatenate(([0], np.cumsum(sizes[which])))
        return out, ends_at[np.searchsorted(cuts, bounds)]


def _joined(data: np.ndarray, spans: np.ndarray, lead: int) -> np.ndarray:
    """The spans in a row, each behind `lead` line breaks."""
    sizes = spans[:, 1] - spans[:, 0] + lead
    out = np.full(int(sizes.sum()), 10, dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    out[words.ranges(starts + lead, sizes - lead)] = data[words.ranges(spans[:, 0], sizes - lead)]
    return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)
