"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import phrases

SCHEMA = "lang string, text string, a long, words string"


def plain(docs, least: int, top: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            own = [w for w in re.split("[\x20\x09]+", piece) if w]
            total[lang] += len(own)
            for size in range(1, 5):
                found[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        most = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    most[p[i : i + size]] = max(most[p[i : i + size]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * most[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(2, 10_000), (5, 20)])
def test_equals_plain_counting(spark, monkeypatch, least, top):
    # Small parts, so that long stripes are shared out.
    monkeypatch.setattr(phrases, "PART_WORDS", 50)
    monkeypatch.setattr(phrases, "SLICE", 500)
    choice = random.Random(5)
    vocabulary = ["the", "The", "cat", "œuf", "Ä", "ä", "a-b", "日本", "x", "#"]
    docs = [
        (choice.choice(["en", "de", None, "und", ""]), "".join(choice.choice(vocabulary) + choice.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(choice.randrange(60))))
        for _ in range(60)
    ]
    docs += [("en", "one two three four five, one two three four")] * 7 + [("en", None), (None, ""), ("en", "x"), ("fr", " .\n")]
    docs += [("en", "hot word " * 400)]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(4)
    assert sorted(map(tuple, phrases.top_phrases(rows, least=least, top=top).collect())) == plain(docs, least, top)


def test_no_documents(spark):
    assert phrases.top_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.top_phrases(spark.createDataFrame([("en", "a b", 1, "x")], SCHEMA)).collect() == []


def test_hashes_of_merged_phrases_equal_those_of_the_text(spark):
    import numpy as np
    import pyarrow as pa

    own = phrases.Words(pa.array(["en", "de"]), pa.array(["a b c", "a b"]))
    at = np.array([0, 1, 3])
    listed = pa.array([own.hashes[i : i + 2].view(np.int64).tolist() for i in at])
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en", "de"]), listed], names=["lang", "words"])
    assert (phrases.phrase_hashes(batch) == own.phrases(at, 2)).all()
    assert own.phrases(at, 2)[0] != own.phrases(at, 2)[2]
