"""Leaked passages against an exact search over every place of every text."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from tidemark.llm import decontamination

WORDS = [f"w{i}" for i in range(400)]


def distance_in(text: list[str], item: list[str]) -> int:
    """Least edit distance of the item to any part of the text."""
    row = [0] * (len(text) + 1)
    for word in item:
        after = [row[0] + 1]
        for j, other in enumerate(text):
            after.append(min(row[j + 1] + 1, after[j] + 1, row[j] + (word != other)))
        row = after
    return min(row)


def changed(item: list[str], edits: int, draw: random.Random) -> list[str]:
    out = list(item)
    for _ in range(edits):
        at = draw.randrange(len(out))
        kind = draw.choice("rid")
        if kind == "r":
            out[at] = draw.choice(WORDS)
        elif kind == "i":
            out.insert(at, draw.choice(WORDS))
        else:
            del out[at]
    return out


def test_recall_and_no_false_leaks(spark):
    draw = random.Random(3)
    items = [[draw.choice(WORDS) for _ in range(draw.randint(12, 60))] for _ in range(40)]
    texts = []
    for i in range(400):
        body = [draw.choice(WORDS) for _ in range(draw.randint(0, 150))]
        if i % 2:
            item = draw.choice(items)
            at = draw.randint(0, len(body))
            body[at:at] = changed(item, draw.randint(0, len(item) // 4), draw)
        texts.append(body)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked(docs, bench).collect()}
    want = {
        (d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if distance_in(t, item) <= len(item) // 5
    }
    assert len(want) > 120
    assert got <= want
    assert len(got) >= 0.97 * len(want)


def test_items_of_every_size_and_every_place(spark):
    """Each text holds an item twice, once as it is and once with as many words changed as may be."""
    draw = random.Random(8)
    items, texts = [], []
    for size in range(1, 61):
        # Words of its own for each item, so that only planted passages are leaks.
        item = [f"i{size}w{k}" for k in range(size)]
        items.append(item)
        for at in range(size if size < 12 else 4):
            other = list(item)
            for k in range(size // 5):
                other[(at + k * 5) % size] = "changed"
            texts.append((size, [draw.choice(WORDS), *item, *(draw.choice(WORDS) for _ in range(draw.randint(0, 9))), *other, "end"]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(len(t), " ".join(t)) for t in items], "item_id long, text string")
    found = Counter((r["doc_id"], r["item_id"]) for r in decontamination.leaked(docs, bench).collect())
    assert set(found) == {(i, size) for i, (size, _) in enumerate(texts)}
    short = [found[i, size] for i, (size, _) in enumerate(texts) if size < 12]
    assert set(short) == {2}
    assert sum(found.values()) >= 0.97 * 2 * len(texts) and max(found.values()) == 2


def test_places_that_overlap_count_once():
    places = {(0, 10, 20), (1, 9, 20), (2, 19, 30), (1, 20, 30), (0, 30, 40), (3, 0, 10)}
    assert decontamination.apart(places) == [(3, 0, 10), (0, 10, 20), (1, 20, 30), (0, 30, 40)]


def test_odd_rows(spark):
    passage = "Alpha beta, gamma delta epsilon zeta eta theta"
    rows = [(1, None), (2, ""), (3, passage), (3, passage), (4, f"x\n{passage.upper()}!"), (5, "gamma delta epsilon"), (None, passage)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id long, text string, key string, item_id string")
    bench = spark.createDataFrame([(7, passage), (8, None), (9, "alpha beta"), (None, passage)], "item_id long, text string")
    found = decontamination.leaked(docs, bench).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"] or 0) for r in found) == sorted(
        (d, i) for d in (3, 3, 4, 0) for i in (7, 9, 0)
    )
    assert {(r["start"], r["end"]) for r in found if r["doc_id"] == 4 and r["item_id"] != 9} == {(2, 2 + len(passage) + 1)}
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, bench).orderBy("doc_id").collect()] == [1, 2, 5]
    assert decontamination.leaked(docs.limit(0), bench).count() == 0
    assert decontamination.leaked(docs, bench.limit(0)).count() == 0


def test_marks_alone_are_no_words():
    assert decontamination.letters(pa.array(["a b, -- c"]))[3].tolist() == [0, 3]
