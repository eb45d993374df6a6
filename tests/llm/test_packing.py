"""Packing: every id of the tokenizers library lies in exactly one piece, and windows are full."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm.byte_bpe import load
from tripflow.llm.packing import differencing, document_windows, packed, token_ids, windows_of



def _padding(lengths, capacity):
    return sum(0 if n & (n - 1) == 0 else capacity - n for n in lengths)


def test_differencing_gives_near_equal_windows():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(int(sizes[w].sum()) for w in differencing(sizes, 2)) == [14, 16]
    sizes = np.random.default_rng(3).integers(1, 2000, 1500)
    dealt = differencing(sizes, 200)
    assert sorted(i for w in dealt for i in w) == list(range(1500))
    sums = [int(sizes[w].sum()) for w in dealt]
    assert max(sums) - min(sums) < 0.02 * sizes.sum() / 200
    assert sorted(map(len, differencing(np.array([5, 5]), 4))) == [0, 0, 1, 1]


@pytest.mark.parametrize("sizes", [[1], [2048], [1500] * 3, [3, 5000, 2047, 2049], [1] * 5000, list(range(1, 400))])
def test_windows_hold_every_id_once(sizes):
    windows = windows_of(np.array(sizes), 2048, 16)
    lengths = [sum(p[2] for p in w) for w in windows]
    assert max(lengths) <= 2048 and min(lengths) > 0
    at = [0] * len(sizes)
    for item, start, length in sorted(p for w in windows for p in w):
        assert start == at[item]
        at[item] += length
    assert at == sizes
    assert _padding(lengths, 2048) <= 0.01 * sum(sizes)


def test_ids_equal_the_tokenizers_library(spark):
    texts = [None, "", "a b", "x<|endoftext|>y", " \n\t é漢字 12's", "word " * 9000, "same", "same", "z" * 5000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = {}
    pieces = packed(docs, docs_at_once=4).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        ids = got.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids += r.ids
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert {r.doc_id: r.doc_tokens for r in pieces} == {i: len(ids) for i, ids in got.items()}


def test_white_space_too_long_for_the_split_pattern():
    bpe = load(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    run, special = " " * 70_000, re.compile("(?!)")
    for text in ("a" + run, "a" + run + "b", "a" + run[:-1] + "\nb"):
        assert token_ids(text, bpe, special) == bpe.encode(text)
    assert len(token_ids(" " * 2_000_000 + "b", bpe, special)) > 1


def test_windows_of_documents_are_gapless(spark, data_dir):
    rows = document_windows(spark, f"{data_dir}/sf0.001").collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert _padding(ends.values(), 2048) <= 0.01 * sum(ends.values())
    n_docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert len({r.doc_id for r in rows}) == n_docs


def test_no_texts(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
