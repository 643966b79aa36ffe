"""Repeated strings against a brute-force version."""

import hashlib
import random
import time
from pathlib import Path

from feedlake.llm.repeats import without_repeats


def brute_force(rows, length):
    """Mark every string that a smaller (doc_id, start) already has; rows of one doc_id are one document."""
    first = {}
    texts = [(-1 if d is None else d, (t or "").encode()) for d, t in rows]  # a single row may lack its id
    for doc, text in texts:
        for p in range(len(text) - length + 1):
            s = text[p : p + length]
            first[s] = min(first.get(s, (doc, p)), (doc, p))
    out = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < (doc, p):
                gone[p : p + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((None if doc == -1 else doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, length=100, parts=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = without_repeats(docs, length).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got), key=str)
    assert got == brute_force(rows, length)


def test_edited_copies_shared_passages_and_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(30) for _ in range(4)]
    rows = []
    for i in range(120):
        kind = rng.random()
        if kind < 0.4 or not rows:
            t = text(rng.randint(0, 80))
        elif kind < 0.7:  # a copy with a few changed characters
            t = list(rng.choice(rows)[1] or "")
            for _ in range(rng.randint(0, 3)):
                if t:
                    t[rng.randrange(len(t))] = rng.choice("xyz")
            t = "".join(t)
        else:
            t = text(rng.randint(0, 9)) + rng.choice(passages) + text(rng.randint(0, 9)) + rng.choice(passages)
        rows.append((i, t))
    rows += [(200, "a" * 700), (201, "ab" * 300), (202, "a" * 99), (203, "a" * 100), (204, ""), (205, None)]
    rows += [(None, rows[3][1]), (7, rows[7][1]), (8, rows[9][1])]  # no id, a repeated row, a repeated id
    check(spark, rows)
    check(spark, rows, length=37, parts=2)


def test_text_longer_than_one_piece(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcd ") for _ in range(1_300_000))
    docs = spark.createDataFrame([(1, long), (2, "x" * 150 + long[600_000:600_150] + "y" * 150), (3, long)], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    # Runs of one letter repeat themselves from their second byte on.
    assert got == {1: (0, 0), 2: (149 + 150 + 149, 2), 3: (len(long), 1)}


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(empty).collect() == []
    odd = spark.createDataFrame([(1, "t", 5, "x")], "doc_id long, text string, doc long, place string")
    assert without_repeats(odd).first().n_bytes == 1


def test_unlike_texts_without_ids_keep_every_byte(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(90, 400))) for _ in range(3000)]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(None, texts[0] + texts[1])], "doc_id long, text string")
    got = without_repeats(docs).collect()
    assert len(got) == 3001 and all(r.doc_id is None for r in got)
    # Only the text that joins two others repeats anything, or they repeat it.
    assert sum(r.n_removed > 0 for r in got) in (1, 2)


def test_no_shuffle_files_stay_from_ranking_the_anchors(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs())
    files = lambda: {path for folder in folders for path in Path(str(folder)).rglob("shuffle_*.data")}
    before = files()
    rows = [(i, f"{i % 7} of many words that come again " * 9) for i in range(50)]
    without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    until = time.monotonic() + 5
    while files() - before and time.monotonic() < until:  # they are removed in the background
        time.sleep(0.1)
    assert not files() - before
