"""Exact top-k search against brute force."""

import math
import random

from feedlake.llm import topk
from feedlake.llm.topk import exact_top_k, quantised


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def brute_force(rows, is_query, k):
    vectors = [(i, whole(v)) for i, v in rows if i is not None and whole(v) is not None]
    queries = {}
    for i, v in vectors:
        if is_query(i):
            queries[i] = min(v, queries.get(i, v))
    out = []
    for q, own in queries.items():
        scores = [(-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q and len(v) == len(own)]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(6)
    vector = lambda: [rng.choice([-1.0, -0.3, 0.0, 0.25, 0.9]) for _ in range(4)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector()) for i in range(300)]
    rows += [(5, vector()), (10, vector()), (7, rows[7][1]), (None, vector()), (400, None), (410, [0.1, None, 0.2, 0.3]), (420, [math.nan] * 4)]
    rows += [(430, [math.inf, 0.0, 0.0, 0.0]), (440, []), (450, [0.5, 0.5]), (460, [0.1, 0.2]), (470, [1000.0, -1000.0, 5.0, 5.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string").repartition(5)
    vectors = frame.select("vec_id", quantised().alias("vector"))
    for block in (topk.BLOCK, 7):
        monkeypatch.setattr(topk, "BLOCK", block)
        got = sorted(tuple(r) for r in exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect())
        assert got == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_few_candidates_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", quantised().alias("vector"))
    got = sorted(tuple(r) for r in exact_top_k(vectors, vectors, 5).collect())
    assert got == brute_force(rows, lambda i: True, 5)
    assert exact_top_k(vectors.limit(0), vectors.limit(0)).collect() == []
    assert exact_top_k(vectors.limit(0), vectors).collect() == []
