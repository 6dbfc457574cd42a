"""Counts after edits against counts of the whole edited text."""

from __future__ import annotations

import os
import random

from odd_rows import odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamkit.llm.counts import TokenTree, count_edited, count_tokens, edit_text, pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_edits_keep_the_sums_right():
    random.seed(9)
    count = lambda text: len(text.split())
    for _ in range(60):
        text = "".join(random.choices("abc  ", k=random.choice([0, 5, 900, 5000])))
        tree = TokenTree.of([(len(p), count(p)) for p in pieces(text)])
        for _ in range(12):
            start = random.randint(0, len(text) + 2)
            end, new = start + random.choice([0, 1, 7, 2000]), "".join(random.choices("de ", k=random.choice([0, 1, 9, 1500])))
            expected = text[:start] + new + text[end:]
            text, tree, encoded = edit_text(text, tree, start, end, new, count)
            assert text == expected and (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
            assert encoded <= len(new) + 2 * 2600


def test_counts_follow_edits(spark):
    docs = odd_documents(spark, "some words " * 2000)
    edit = F.struct(F.lit(3).alias("start"), F.lit(5).alias("end"), F.lit("new words, joined").alias("text"))
    nothing = F.struct(F.lit(None).cast("int").alias("start"), F.lit(5).alias("end"), F.lit("x").alias("text"))
    edits = F.when(F.col("doc_id") != 2, F.array(edit, nothing, edit))
    counted = count_tokens(docs, FILE)
    whole = Tokenizer.from_file(FILE)
    tokens = lambda text: len(whole.encode(text or "", add_special_tokens=False).ids)
    assert all(r.n_tokens == tokens(r.text) for r in counted.collect())
    after = count_edited(counted.withColumn("edits", edits), FILE).collect()
    assert len(after) == docs.count() and all(r.n_tokens == tokens(r.text) for r in after)
    long = next(r for r in after if r.doc_id == 100)
    assert long.n_encoded < 1200 < len(long.text) and long.n_tokens > long.n_tokens_before
    assert count_tokens(docs.where("false"), FILE).count() == 0
