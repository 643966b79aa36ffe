"""Order MinHash fingerprints: a plain rendering, edits of whole tables, and what likeness says."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from feedlake.llm.fingerprints import as_text, compare_with_edits, document_fingerprints, likeness, order_minhash


def chained(*values):
    """Spark's xxhash64 of several values, unsigned."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else (v % 2**64).to_bytes(8, "little"), seed=seed)
    return seed


def plain_fingerprint(text):
    words = [w for w in re.split(r"[ \t-\r]", text or "") if w]
    bins = {}
    seen = {}
    for i in range(len(words)):
        kmer = chained(*words[i : i + 5]) >> 26
        seen[kmer] = seen.get(kmer, -1) + 1
        bins.setdefault(kmer >> 32, []).append((kmer, seen[kmer], i))
    parts = []
    for b in [*range(32, 64), *range(32)]:  # signed order
        least = sorted(bins.get(b, []))[:2]
        if not least:
            parts.append(0)
            continue
        signed = lambda v: v - (1 << 38) if v >> 37 else v
        end = signed((b << 32) + (1 << 32) - 1)
        inside = [signed(k) for k, _, _ in sorted(least, key=lambda m: m[2])]
        pair = chained(*(inside + [end])[:2])
        parts.append(((pair - (1 << 64) if pair >> 63 else pair) % 65535) + 1)
    return parts


def test_equals_plain_rendering(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choice(["a", "b", "état", "\n", "x1"]) for _ in range(rng.randint(0, 400))) for _ in range(60)] + [None, "", "one", "same " * 3000]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", order_minhash(F.col("text")).alias("f")).collect()
    assert [r.f for r in got] == [plain_fingerprint(r.text) for r in got]


def test_likeness_follows_order_and_repeats(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(600)]
    blocks = [words[i : i + 50] for i in range(0, 600, 50)]
    moved = [w for b in rng.sample(blocks, len(blocks)) for w in b]
    cases = [(words, words), (words, words[:590] + ["new"] * 10), (words, words[:300] + [f"v{i}" for i in range(300)]), (words, moved), (words, [f"u{i}" for i in range(600)]), ([], []), ([], words)]
    frame = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(cases)], "i int, a string, b string")
    near = [r[0] for r in frame.orderBy("i").select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b")))).collect()]
    assert near[0] == near[5] == 1 and near[4] == near[6] == 0
    assert near[1] > 0.85 and 0.05 < near[2] < 0.5
    # The same sentences in another order share nearly all five-word strings, but only half of the ordered pairs.
    assert 0.2 < near[3] < 0.75


def test_edits_take_the_next_document(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice(["one", "zwei", "日本語", "🙂", "x"]) for _ in range(rng.randint(0, 60)))
    rows = [(i, text()) for i in range(-40, 400, 3)] + [(None, "no id here"), (1000, None), (1001, ""), (1002, "a long end " * 5000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, next int").repartition(6)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    ordered = [(i, t or "") for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    want = {}
    for (i, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(own) // 4
        edited = own[: len(own) - quarter] + after[:quarter]
        print_of = lambda t: "".join(f"{x:04x}" for x in plain_fingerprint(t)) if t.isascii() else None
        want[i] = (len(own), hashlib.sha256(edited.encode()).hexdigest(), print_of(own), print_of(edited))
    got = document_fingerprints(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_chars, r.edited_sha256) == want[r.doc_id][:2]
        assert all(w is None or w == g for w, g in zip(want[r.doc_id][2:], (r.fingerprint, r.edited_fingerprint)))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_repeated_rows_and_small_tables(spark):
    rows = [(1, "a b c d e f g h"), (1, "a b c d e f g h"), (None, "x"), (None, "y"), (2, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    done = compare_with_edits(docs).select("doc_id", as_text(F.col("fingerprint")).alias("f")).collect()
    assert len(done) == 5 and len({r.f for r in done if r.doc_id == 1}) == 1
    assert compare_with_edits(docs.limit(0)).collect() == []
    single = compare_with_edits(spark.createDataFrame([(7, "abcdefgh")], "doc_id long, text string")).first()
    assert single.edited == "abcdefab" and single.near_next == 1
