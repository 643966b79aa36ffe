"""Collocations against brute force, and the counters behind them."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from feedlake.llm import collocations as module
from feedlake.llm.collocations import collocations
from feedlake.llm.quotient import Layout


def plain_collocations(rows, least, top):
    words, phrases, totals = Counter(), Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            for size in (1, 2, 3):
                for i in range(len(own) - size + 1):
                    phrases[lang, tuple(own[i : i + size])] += 1
    out = {}
    frequent = {k: a for k, a in phrases.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in frequent.items():
        if any(len(q) > len(p) and other == lang and p in (q[:2], q[1:]) and 100 * f >= 50 * a for (other, q), f in frequent.items()):
            continue
        cuts = [(1000000 * a * a // (phrases[lang, p[:k]] * phrases[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), phrases[lang, p[:k]], phrases[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -s) for lang, own in out.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1))


def test_equals_brute_force(spark):
    rng = random.Random(11)
    parts = ["New York", "new york city", "the", "The", "of", "état", "x y", "日本", "a\x1cb", "-"]
    glue = [" ", "  ", "\t", ". ", ",", "\n", " ", " ", " "]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(parts) + rng.choice(glue) for _ in range(rng.randint(0, 30)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", "of the " * 30000), ("zz", "only once"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int").repartition(4)
    want = plain_collocations(rows, 10, 40)
    assert len(want) > 60
    assert sorted(tuple(r) for r in collocations(docs, top=40).collect()) == want


def test_no_phrase_is_lost_where_texts_are_cut(monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)
    monkeypatch.setattr(module, "SLICE", 100)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "bb", "ccc", "d."]) for _ in range(rng.randint(0, 400))) for _ in range(9)]
    rows = pa.RecordBatch.from_arrays([pa.array(["en"] * 9), pa.array([t.encode() for t in texts])], ["lang", "text"])
    numbers, known = {"a": 1, "bb": 2, "ccc": 3, "d": 4}, []
    for block in module._blocks(iter([rows])):
        words = block.column("words")[0].as_py()
        known.append({"tokens": block.column("tokens")[0].as_py(), "place": list(range(len(words))), "id": [numbers[w] for w in words]})
    layout = Layout(3, 13)
    blocks = pa.RecordBatch.from_pylist(known, pa.schema([("tokens", pa.binary()), ("place", pa.list_(pa.int32())), ("id", pa.list_(pa.int64()))]))
    got = Counter()
    for found in layout.at_least(1)(module._phrases(layout)(iter([blocks]))):
        got += Counter({(r["first"], r["second"], r["third"]): r["n"] for r in found.to_pylist()})
    want = Counter()
    for piece in ".".join(texts).split("."):
        own = [numbers[w] for w in piece.split()]
        want += Counter(zip(own, own[1:], [0] * len(own))) + Counter(zip(own, own[1:], own[2:]))
    assert got == want


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []


def test_counters_restore_their_keys():
    rng = np.random.default_rng(3)
    for bits in (1, 5, 16, 21, 32):
        layout = Layout(bits, 13)
        keys = [rng.integers(0, 1 << bits, 3000, np.uint64) for _ in range(3)]
        want = Counter(zip(*(k.tolist() for k in keys)))
        rows = list(layout.gather(iter([layout.count(*(k[i::3] for k in keys)) for i in range(3)])))
        got = Counter({(r["first"], r["second"], r["third"]): r["n"] for found in layout.at_least(1)(iter(rows)) for r in found.to_pylist()})
        assert got == want
