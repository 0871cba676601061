"""The whole pipeline, stage by stage, on a folder with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import packing, quality, staging, tokens

SCHEMA = "doc_id long, text string, lang string, key string, part int"


def _prose(draw: random.Random, size: int) -> str:
    syllables = ["ka", "lo", "mi", "tre", "sun", "ver", "dal", "po", "ni", "gra", "est", "um"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(size)]
    return ". ".join(" ".join(words[i : i + 9]) for i in range(0, size, 9))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    draw = random.Random(4)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = _prose(draw, 20)
    plain = [_prose(draw, 150) for _ in range(8)]
    # The credentials are made up, too.
    secret = f"{_prose(draw, 80)} password = hunter2hunter2 {_prose(draw, 80)}"
    rows = [(i, t) for i, t in enumerate(plain)]
    rows += [(0, plain[0]), (None, plain[0]), (None, plain[0]), (50, plain[0]), (51, plain[1] + " more")]
    rows += [(None, _prose(draw, 150)), (60, f"{_prose(draw, 80)} {item} {_prose(draw, 80)}"), (61, secret), (62, None), (63, ""), (64, "spam " * 500)]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    held = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        held.append(staging.written(stage(spark, held[-1], folder), "test-stage"))
    return rows, item, held, folder


def _texts(docs) -> Counter:
    return Counter(r["text"] for r in docs.collect())


def test_each_stage_does_its_part(spark, stages):
    rows, item, (docs, good, single, clean, safe, packed), _ = stages
    assert all(d.columns == docs.columns for d in (good, single, clean, safe))
    assert _texts(good) == Counter(t for _, t in rows if t and not t.startswith("spam"))
    assert _texts(good) == _texts(quality.passing(docs))
    left = _texts(single)
    assert set(left.values()) == {1}
    assert len(left) == len({t.removesuffix(" more") for t in _texts(good)})
    assert _texts(clean) == Counter(t for t in left.elements() if item not in t)
    assert _texts(safe) == Counter(re.sub("hunter2hunter2", "[assign removed]", t) for t in _texts(clean))

    library = Tokenizer.from_file(tokens.vocabulary_file())
    pieces = packed.where("start = 0 and length = doc_tokens").collect()
    assert all(r["ids"][-1] == packing.END_TOKEN for r in pieces)
    assert Counter(library.decode(r["ids"][:-1]) for r in pieces) == _texts(safe)


def test_the_pipeline_runs_all_stages(spark, stages):
    *_, packed = stages[2]
    assert corpus_pipeline.run(spark, stages[3]).count() == packed.count()
