"""Packed blocks and token files: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents
from tokenizers import Tokenizer

from streamkit.llm import blocks
from streamkit.llm.encoder import WordEncoder
from streamkit.llm.token_files import read_tokens, token_index, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as f:
        return WordEncoder(f.read(), most=50), Tokenizer.from_file(FILE)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 900), max_size=3000), st.sampled_from([0, 50, 95, 100]))
def test_blocks_round_trip(values, percentile):
    data, starts = blocks.pack(np.array(values, np.uint32), percentile)
    assert blocks.unpack(data, starts).tolist() == values
    if len(values) > blocks.BLOCK:
        assert blocks.unpack_block(data, int(starts[1])).tolist() == values[blocks.BLOCK : 2 * blocks.BLOCK]


def test_few_large_values_cost_little():
    values = np.arange(1024, dtype=np.uint32) % 16
    small = len(blocks.pack(values)[0])
    values[::100] = 4_000_000_000
    assert len(blocks.pack(values)[0]) == small + 6 * 11


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abcABCß.,' \n\t1İΣσéÉÅ|<>", max_size=40))
def test_words_encode_as_the_whole_text_does(both, text):
    mine, whole = both
    assert mine.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, scratch, both):
    docs = odd_documents(spark, *(f"text number {i}, {'more ' * (i % 50)}" for i in range(300)))
    write_tokens(docs.repartition(5), f"{scratch}/tokens", FILE)
    got = read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text or ""))
    start = 0
    for found, row in zip(got, rows, strict=True):
        ids = [*both[1].encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (found.doc_id, found.start, found.n_tokens) == (row.doc_id, start, len(ids))
        assert np.frombuffer(found.ids, "<u4").tolist() == ids
        start += len(ids)


def test_index_describes_ids_and_takes_no_rows(spark):
    docs = odd_documents(spark)
    row = token_index(docs.where("doc_id = 4"), FILE).collect()
    assert [tuple(r) for r in row] == [(4, 0, 1, zlib.crc32(np.array([1], "<u4").tobytes()))]
    assert token_index(docs.where("false"), FILE).count() == 0
