"""Vector codes against plain loops."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from feedlake.llm.codes import compress, embedding_codes


def plain_codes(rows, parts=16, size=64, rounds=2):
    """Rows (vec_id, label, vector) to their codes, errors and codebooks, with every distance evaluated."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    lengths = Counter(len(v) for *_, v in whole if v and len(v) % parts == 0)
    common = max(lengths, key=lambda n: (lengths[n], n))
    whole = [(i, label, v) for i, label, v in whole if len(v) == common]
    width = common // parts
    cut = lambda v: [tuple(v[k * width : (k + 1) * width]) for k in range(parts)]
    first = sorted(whole, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:size]
    books = [[cut(v)[k] for *_, v in first] for k in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for *_, v in whole:
            for k, part in enumerate(cut(v)):
                members[k][nearest(part, books[k])[1]].append(part)
        books = [[tuple(sum(c) // len(own) for c in zip(*own)) if own else e for e, own in zip(book, m)] for book, m in zip(books, members)]
    coded = [(i, label, [nearest(p, book) for p, book in zip(cut(v), books)]) for i, label, v in whole]
    return [(i, label, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)) for i, label, found in coded], books


def test_equals_plain_loops_with_ties_and_odd_rows(spark, tmp_path):
    rng = random.Random(12)
    near = lambda: [rng.choice([-0.5, -0.02, 0.0, 0.011, 0.3]) + rng.choice([0, 0.004]) for _ in range(32)]
    common = near()
    rows = [(i, rng.choice([1, 2, None]), common if i % 3 == 0 else near()) for i in range(10, 260)]
    rows += [(5, 1, near()), (5, 1, near()), (12, 2, rows[2][2]), (None, 3, near()), (1, 1, None), (2, 1, [math.nan] * 32), (3, 1, [None] + [0.1] * 31)]
    rows += [(4, 1, [math.inf] * 32), (6, 1, []), (7, 1, [0.5] * 16), (8, 1, [0.5] * 33), (300, 4, [100.0] * 32)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, codes string")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    single = [(i, label, [v if v is None else r for v, r in zip(e, np.float32([0 if v is None else v for v in e]).tolist())] if e else e) for i, label, e in rows]
    want, books = plain_codes(single)
    by_label = Counter()
    for _, label, _, error in want:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    got = sorted((tuple(r) for r in embedding_codes(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, code, error, by_label[label], digest) for i, label, code, error in want), key=str)


def test_few_and_no_vectors(spark):
    rows = [(1, "a", [0, 0, 5, 5]), (2, None, [9, 9, 0, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, vector array<long>")
    coded, books = compress(vectors, parts=2)
    assert sorted(tuple(r) for r in coded.select("vec_id", "codes", "error").collect()) == [(1, [0, 0], 0), (2, [1, 1], 0)]
    assert books.tolist() == [[[0, 0], [9, 9]], [[5, 5], [0, 0]]]
    assert compress(vectors.limit(0), parts=2)[0].collect() == []
