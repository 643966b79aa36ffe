"""Benchmark passages against brute force."""

import hashlib
import random
import re

from feedlake.llm import contamination
from feedlake.llm.contamination import contamination_report, find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, size=10):
    out = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            n = min(size, len(own))
            for i in range(len(own) - n + 1 if own else 0):
                for p in range(len(words) - n + 1):
                    if words[p : p + n] == own[i : i + n]:
                        hit.update(range(p, p + n))
                        found.add("" if item is None else str(item))
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up(rng):
    text = lambda n: "".join(rng.choice(["a", "B", "the", "é", "of", "7"]) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 5, 10, 11, 25]))) for i in range(12)] + [(3, text(12)), (None, text(14)), (99, None), (98, " ?! ")]
    docs = []
    for i in range(80):
        parts = [text(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 2)):
            parts += [(rng.choice(items)[1] or "").upper(), " ", text(rng.randint(0, 5))]
        docs.append((i, "".join(parts)))
    return docs + [(None, docs[3][1]), (4, docs[4][1]), (500, None), (501, "")], items


def test_equals_brute_force_in_one_block_or_many(spark, monkeypatch):
    docs, items = made_up(random.Random(2))
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    right = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    for chars in (contamination.BLOCK_CHARS, 400):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", chars)
        got = find_benchmark_words(left, right).collect()
        assert sorted(((r.doc_id, r.n_words, sum(r.hits[1::2]) - sum(r.hits[::2]), r["items"]) for r in got), key=str) == want
    assert find_benchmark_words(left.limit(0), right).collect() == []
    assert all(r["items"] == [] for r in find_benchmark_words(left, right.limit(0)).collect())


def test_report_columns(spark, tmp_path):
    docs, items = made_up(random.Random(4))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((tuple(r) for r in contamination_report(spark, str(tmp_path)).collect()), key=str)
    want = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in brute_force(docs, items)]
    assert got == sorted(want, key=str)
