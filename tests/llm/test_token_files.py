"""Token files: the packing of ids, and what whole texts give when they are read back."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import token_files, tokens

# Made up: odd texts, among them one that holds the vocabulary's own mark and one as long as several rows of a file.
TEXTS = [
    (3, "The cat  sat.\n\n"), (1, None), (2, ""), (7, "a<|endoftext|>b"), (7, "a<|endoftext|>b"), (7, "another"),
    (None, "no key"), (5, "wide  blank 　x"), (4, "\n"), (9, "1 22 333 " * 120_000), (8, "日本語 😀 œuf"),
]


@given(st.lists(st.one_of(st.integers(0, 200), st.integers(0, 2**31 - 1)), min_size=1, max_size=700))
def test_packed_ids_come_back(ids):
    blocks = token_files.pack(np.array(ids, dtype=np.uint32))
    assert token_files.unpack(blocks)[: len(ids)].tolist() == ids
    last = (len(ids) - 1) // token_files.BLOCK
    assert token_files.unpack(blocks, last)[: len(ids) - last * token_files.BLOCK].tolist() == ids[last * token_files.BLOCK :]


def test_few_wide_ids_do_not_widen_a_block():
    ids = np.full(token_files.BLOCK, 5, dtype=np.uint32)
    ids[:12] = 50_000
    assert token_files.pack(ids)["width"].tolist() == [0]
    ids[:13] = 50_000
    assert token_files.pack(ids)["width"].tolist() == [16]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS], "name long, body string, start string").repartition(3)
    token_files.write(docs, path, "name", "body")
    return path


def _expected():
    library = Tokenizer.from_file(tokens.vocabulary_file())
    return [(k, library.encode(t or "", add_special_tokens=False).ids + [token_files.END_TOKEN]) for k, t in TEXTS]


def test_documents_come_back_in_order(spark, written):
    rows = sorted(token_files.read(spark, written, "name").collect(), key=lambda r: r["start"])
    assert [r["name"] for r in rows] == sorted((k for k, _ in TEXTS), key=lambda k: (k is not None, k))
    assert sorted(((r["name"] or 0, r["ids"]) for r in rows)) == sorted((k or 0, ids) for k, ids in _expected())
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    sums = {r["start"]: r["ids_crc32"] for r in token_files.digests(spark, written, "name").collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4")) for r in rows}


def test_any_stretch_can_be_read(spark, written):
    rows = sorted(token_files.read(spark, written, "name").collect(), key=lambda r: r["start"])
    ids = [i for r in rows for i in r["ids"]]
    for first, end in ((0, 1), (5, 300), (len(ids) - 300, len(ids)), (len(ids), len(ids) + 5), (100, 400_000)):
        found = sorted(token_files.stretch(spark, written, first, end).collect())
        assert [i for r in found for i in r["ids"]] == ids[first:end]


def test_no_documents(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).collect() == []
