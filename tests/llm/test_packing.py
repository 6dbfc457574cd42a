"""Packing: every id lies in one piece, sequences are full, the tightest one is found."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents
from tokenizers import Tokenizer

from streamkit.llm.byte_encoder import ByteEncoder, process_encoder
from streamkit.llm.packing import OpenSequences, Piece, Sequence, pack, pack_documents, packed_documents, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as f:
        return ByteEncoder(f.read(), most=50), Tokenizer.from_file(FILE)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("abcABß.,'s \n\t1İé|<>  \x1c\x85", max_size=40))
def test_words_encode_as_the_whole_text_does(both, text):
    mine, whole = both
    for case in (text, f"a {text} <|endoftext|> b"):
        assert mine.encode(case).tolist() == whole.encode(case, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" a b", "a\n b", "a\n\t b c", "a b ", "a\n ", "a  b c", "a \n b", " ", "\x1c b", "a \x1c b", "a\u3000 b"])
def test_spaces_beside_other_white_space_encode_as_in_the_whole_text(both, text):
    mine, whole = both
    assert mine.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_a_process_keeps_its_encoder_for_one_job():
    with open(FILE, encoding="utf-8") as f:
        text = f.read()
    kept = process_encoder(text, "a")
    assert process_encoder(text, "a") is kept
    assert process_encoder(text, "b") is not kept


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=60), st.lists(st.integers(1, 40), max_size=60))
def test_the_tightest_open_sequence_is_taken(rooms, lengths):
    tree = OpenSequences(40)
    for room in rooms:
        tree.add(Sequence(room))
    for length in lengths:
        best = min((r for r in rooms if r >= length), default=None)
        found = tree.take(length)
        assert (found.room if found else None) == best
        if found:
            rooms.remove(best)
    assert [s.room for s in tree.all()] == sorted(rooms)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=80), st.sampled_from([0, 3]))
def test_pieces_cover_each_document_once(lengths, slack):
    docs = [Piece(i, 0, n, np.arange(n)) for i, n in enumerate(lengths)]
    done, rest = pack(docs, 64, slack)
    assert all(0 <= s.room <= slack and s.room == 64 - sum(len(p.ids) for p in s.pieces) for s in done)
    assert sum(len(p.ids) for p in rest) < 64
    found = defaultdict(list)
    for piece in [p for s in done for p in s.pieces] + rest:
        assert len(piece.ids) and piece.ids[0] == piece.start
        found[piece.doc_id].extend(piece.ids.tolist())
    assert {i: sorted(ids) for i, ids in found.items()} == {i: list(range(n)) for i, n in enumerate(lengths) if n}


def test_documents_that_fit_together_stay_whole():
    random.seed(2)
    lengths = [n for a in random.choices(range(1, 64), k=500) for n in (a, 64 - a)]
    done, rest = pack([Piece(i, 0, n, np.zeros(n)) for i, n in enumerate(lengths)], 64, 0)
    assert not rest and len(done) == 500 and all(len(p.ids) == p.doc_tokens for s in done for p in s.pieces)


def test_packed_documents_decode_to_their_ids(spark, both):
    random.seed(3)
    texts = (" ".join(random.choices(["alpha", "beta,", "gamma\n", "δ"], k=random.randint(0, 900))) for _ in range(150))
    docs = odd_documents(spark, *texts).repartition(7)
    packed = pack_documents(docs, FILE, size=256, slack=4)
    rows = packed.collect()
    expected = [(r.doc_id, [*both[1].encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect()]
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in expected)
    found, whole = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        found[r.doc_id, r.doc_tokens].extend(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, ids in expected:
        whole[doc_id, len(ids)].extend(ids)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in whole.items()}
    assert all(found[k] == v for k, v in whole.items() if len(v) == k[1])  # ids in order where the key is unique
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    sizes = []
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        sizes.append(sum(n for _, n in places))
    assert max(sizes) <= 256 and sum(size < 252 for size in sizes) <= 1
    assert sorted(len(r.ids) // 4 for r in sequences(packed).collect()) == sorted(sizes)


def test_no_documents_and_stored_ones(spark, data_dir):
    assert pack_documents(odd_documents(spark).where("false"), FILE).count() == 0
    got = packed_documents(spark, os.path.join(data_dir, "odd"))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    empty = pack_documents(odd_documents(spark).where("doc_id = 4"), FILE).first()
    assert (empty.length, zlib.crc32(empty.ids)) == (1, zlib.crc32(np.array([1], "<u4").tobytes()))
    assert got.agg({"length": "sum"}).first()[0] == got.where("start = 0").agg({"doc_tokens": "sum"}).first()[0]
