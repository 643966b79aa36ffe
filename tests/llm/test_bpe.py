"""Encoding and token counts against the tokenizers library."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm import bpe
from feedlake.llm.bpe import Encoder, encode_texts, vocabulary
from feedlake.llm.lengths import at_limits, count_tokens, length_table

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
ENCODER = Encoder(vocabulary())
LETTERS = "aAbehtn'sSlL 1½²Σσςİıéé́ß\x1c\x1d\x85\xa0​　中文😀<|>_-.,٣\n\t\x00Ǆ﻿"


def check(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ENCODER.encode(text) == want
    assert ENCODER.decode(want) == LIBRARY.decode(want, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(LETTERS, max_size=40), st.text(st.characters(max_codepoint=0x24F), max_size=40)))
def test_equals_library(text):
    check(text)


def test_every_character_and_marks_in_a_row():
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    rng = random.Random(7)
    marks = [c for c in characters if 0x300 <= ord(c) < 0x370 or 0x1DC0 <= ord(c) < 0x1E00 or 0x591 <= ord(c) < 0x5C8 or 0x1E000 <= ord(c) < 0x1E030]
    texts = characters + ["".join(rng.choice([*marks[:40], *rng.choices(marks, k=9), "a", "é", " "]) for _ in range(12)) for _ in range(20000)]
    for at in range(0, len(texts), 50000):
        part = texts[at : at + 50000]
        for text, want in zip(part, LIBRARY.encode_batch(part, add_special_tokens=False)):
            assert ENCODER.encode(text) == want.ids, ascii(text)


def test_special_tokens_long_words_and_forgetting(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    for text in ("a<|endoftext|>B <|startoftext|>", "<|endoftext|>" * 3, "thewordsofthis" * 400, "é中" * 300, "they're we'll 'S", "x, y. ,z.,"):
        check(text)


def test_frames_keep_rows_and_columns(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "Hello,  world", "y"), (3, "", "z")]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary())
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted(((r.doc_id or 0), r.decoded) for r in got.collect()) == [(0, "hello</w> ,</w> world</w>"), (1, ""), (1, ""), (3, "")]
    assert encode_texts(got.select("doc_id", got.decoded.alias("text")).limit(0), vocabulary()).collect() == []


def test_length_table(spark):
    rng = random.Random(8)
    texts = [" ".join(["word"] * rng.choice([0, 1, 5, 5, 900, 1100, 3000])) for _ in range(60)] + [None]
    sizes = [len((t or "").split()) for t in texts]
    table = length_table(count_tokens(spark.createDataFrame([(t, 1) for t in texts], "text string, part int"), vocabulary())).checkpoint()
    answers = {r.context_limit: (r.n_docs, r.n_longer, r.tokens_kept, r.tokens_total, round(r.share, 9)) for r in table.collect()}
    assert answers == {
        n: (sizes.count(n), sum(s > n for s in sizes), sum(min(s, n) for s in sizes), sum(s for s in sizes if s <= n), round(sum(s <= n for s in sizes) / len(sizes), 9))
        for n in set(sizes)
    }
    got = {r.context_limit: (r.n_longer, r.tokens_kept) for r in at_limits(table, [0, 7, 1000, 9999]).collect()}
    assert got == {n: (sum(s > n for s in sizes), sum(min(s, n) for s in sizes)) for n in (0, 7, 1000, 9999)}
    assert length_table(table.select(table.n_docs.alias("n_tokens")).limit(0)).collect() == []
