"""Secret scans: credentials and keys in texts, found by one automaton.

All rules are compiled into a single deterministic automaton that reads each byte
once and tells where matches end. The spans of assigned secrets, access keys and hex
keys are put together from those places alone. The other kinds are rare and their
patterns long, so the automaton only looks for their openings, and the texts that hold
one are searched again for their spans.

Defined results: a null or empty text has no secrets. Spans are in code points,
end exclusive. Matches of one kind don't overlap; those of different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.automaton import Automaton

#: What may stand between the lines of a key: blanks, quotes, comment signs, and line breaks written as escapes.
_GAP = r"(?:\\[nrt]|[\W_]){0,64}+"
#: A private key from its first line to the matching last one. If that is missing, the key ends with its base64:
#: long runs of it, and shorter ones that fill a line.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
    r"(?:(?:[^-]++|-(?!----BEGIN |----END \1-----))*+-----END \1-----"
    rf"|(?:{_GAP}(?:(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+|[A-Za-z0-9+/=]{{16,}}+)"
    r"""|[\x20\t"'+,;]*(?:\r?\n|(?:\\r)?\\n)[\x20\t"'+>|#*]*[A-Za-z0-9+/=]++(?=[\x20\t"'+,;]*(?:[\r\n\\]|\Z)))*+)"""
)
#: Kinds whose spans come from the automaton, and those that are searched for once it has met an opening.
BASE_KINDS = ("assign", "access", "hex")
RARE_KINDS = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", PRIVATE_KEY),
    "hosting": (r"gh[oprsu]_[A-Za-z0-9]{4}", r"gh[oprsu]_[A-Za-z0-9]{36}"),
    "chat": (r"xox[abprs]-[A-Za-z0-9]", r"xox[abprs]-[A-Za-z0-9][A-Za-z0-9-]{9,}"),
    "signed": (r"eyJ[A-Za-z0-9_-]{4}", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
}
KINDS = (*BASE_KINDS, *RARE_KINDS)
#: Names that a secret is assigned to, by length, and what stands between name and secret.
NAMES = {5: "token", 6: "passwd|secret|apikey", 7: "api_key", 8: "password"}
ASSIGNED = rf"""(?ai:{"|".join(NAMES.values())})["']?\x20*[:=]\x20*["']?"""
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 8, 16, 32
#: What the automaton looks for. A run of places where `value`, `access` or `hex` ends is one secret.
PROBES = {
    **{f"name_{size}": f"(?ai:{names})" for size, names in NAMES.items()},
    "assigned": ASSIGNED,
    "value": ASSIGNED + "[A-Za-z0-9+/_.=-]+",
    "access": rf"AKIA[A-Z0-9]{{{LEAST_ACCESS - 4},}}",
    "hex": rf"[0-9a-f]{{{LEAST_HEX},}}",
    **{kind: opening for kind, (opening, _) in RARE_KINDS.items()},
}


@lru_cache(maxsize=1)
def _automaton() -> Automaton:
    return Automaton(list(PROBES.values()))


@lru_cache(maxsize=1)
def _patterns() -> dict[str, re.Pattern]:
    return {kind: re.compile(pattern) for kind, (_, pattern) in RARE_KINDS.items()}


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring places."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return places[np.concatenate(([0], breaks + 1))[: len(places)]], places[np.concatenate((breaks, [len(places) - 1]))[: len(places)]]


def _assigned(ends: dict[str, np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Start and end of each assignment, and where its secret starts.

    Assignments are taken from the left and don't overlap; one whose value is too short still takes up its place.
    """
    first, last = _runs(ends["value"])
    starts = ends["assigned"] + 1
    starts = starts[np.isin(starts, ends["value"])]
    names = np.concatenate([ends[f"name_{size}"] for size in NAMES])
    begins = np.concatenate([ends[f"name_{size}"] - size + 1 for size in NAMES])
    order = np.argsort(names)
    # No name lies between the one that a secret is assigned to and the secret.
    begins = begins[order][np.searchsorted(names[order], starts) - 1]
    stops = last[np.searchsorted(first, starts, side="right") - 1] + 1
    done = 0
    for begin, start, stop in zip(begins.tolist(), starts.tolist(), stops.tolist()):
        if begin >= done:
            done = stop
            if stop - start >= LEAST_ASSIGNED:
                yield begin, stop, start


def found_in(texts: pa.Array, automaton: Automaton) -> dict[int, list[tuple[int, int, int, int, int]]]:
    """By text: start, number of the kind, end, and span of the secret itself, for all texts that hold any."""
    data, bounds = words.text_bytes(texts)
    places, bits = automaton.ends(data, bounds)
    ends = {name: places[bits >> k & 1 == 1] for k, name in enumerate(PROBES)}
    spans = []
    if len(ends["value"]):
        spans += [(begin, 0, stop, start, stop) for begin, stop, start in _assigned(ends)]
    for kind, least in ((1, LEAST_ACCESS), (2, LEAST_HEX)):
        first, last = _runs(ends[BASE_KINDS[kind]])
        spans += [(a, kind, b, a, b) for a, b in zip((first - least + 1).tolist(), (last + 1).tolist())]

    # From places to code points of each text.
    text_starts = bounds[:-1] + np.arange(len(bounds) - 1)
    found: dict[int, list] = {}
    if spans:
        table = np.array(spans)
        owner = np.searchsorted(text_starts, table[:, 0], side="right") - 1
        inner = np.flatnonzero(data & 0xC0 == 0x80)
        at = table[:, [0, 2, 3, 4]] - owner[:, None]
        at -= np.searchsorted(inner, at) + (bounds[owner] - np.searchsorted(inner, bounds[owner]))[:, None]
        for i, kind, (start, end, a, b) in zip(owner.tolist(), table[:, 1].tolist(), at.tolist()):
            found.setdefault(i, []).append((start, kind, end, a, b))
    for kind, pattern in _patterns().items():
        for i in np.unique(np.searchsorted(text_starts, ends[kind], side="right") - 1).tolist():
            for m in pattern.finditer(texts[i].as_py()):
                found.setdefault(i, []).append((m.start(), KINDS.index(kind), m.end(), m.start(), m.end()))
    return {i: sorted(own) for i, own in found.items()}


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key and `found`: an array of (kind, start, end, secret_start, secret_end)."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    machine = _automaton()
    item = pa.struct([("kind", pa.string()), *((n, pa.int64()) for n in ("start", "end", "secret_start", "secret_end"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text"):
                found = found_in(piece.column(1), machine)
                rows = [[(KINDS[k], start, end, a, b) for start, k, end, a, b in found.get(i, ())] for i in range(piece.num_rows)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(rows, pa.list_(item))], names=["key", "found"])

    kind = source.schema["key"].dataType.simpleString()
    fields = "kind: string, start: bigint, end: bigint, secret_start: bigint, secret_end: bigint"
    return source.mapInArrow(run, f"key {kind}, found array<struct<{fields}>>").withColumnRenamed("key", key)


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, each secret in the text replaced by `[kind removed]`."""
    machine = _automaton()
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, text):
                column = piece.column(at)
                found = found_in(column, machine)
                if found:
                    values = column.to_pylist()
                    for i, own in found.items():
                        values[i] = _without(values[i], own)
                    piece = piece.set_column(at, piece.schema.field(at), pa.array(values, column.type))
                yield piece

    return docs.mapInArrow(run, docs.schema)


def _without(text: str, found: list[tuple[int, int, int, int, int]]) -> str:
    out, done = [], 0
    for _, k, _, start, end in sorted(found, key=lambda x: (x[3], -x[4])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[k]} removed]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document; counts, spans, and a digest of the spans of the three basic kinds."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
