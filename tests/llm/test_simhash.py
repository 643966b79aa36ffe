"""SimHash fingerprints and groups against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlake.llm.simhash import link_fingerprints, near_duplicates, segment_counts, simhash


def plain_simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(values, bits):
    """Smallest member reachable, for each value."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("bits", [1, 2])
def test_links_equal_brute_force(spark, bits):
    rng = random.Random(bits)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = {0, -1, 1, 3, -(2**63)}
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(8):  # chains with steps of one to three bits
            values.add(signed(v))
            for _ in range(rng.randint(1, 3)):
                v ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.fingerprint: r.component for r in link_fingerprints(frame, bits).collect()}
    assert {v: found.get(v, v) for v in values} == components(values, bits)


def test_segment_counts(spark):
    values = [0, -1, 0x123456789ABCDEF0, -(2**63), 2**62 + 7]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", segment_counts(F.col("v")).alias("c")).collect()
    for r in rows:
        for i in range(16):
            assert r.c >> 4 * i & 15 == (r.v >> 4 * i & 15).bit_count()


def test_documents_with_copies_and_odd_rows(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Red", "blue", "GREEN", "tall", "É", "short", "old"]) for _ in range(rng.randint(1, 400))) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.lower() + "\n") for i, t in enumerate(texts)]
    rows += [(200, None), (201, ""), (202, " \t"), (None, texts[4]), (5, texts[5]), (203, "two words"), (204, "word")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, fingerprint int, component string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {t: plain_simhash(t) for _, t in rows}
    assert all(simhash(t) == p for t, p in prints.items())
    label = components(set(prints.values()), 2)
    least = {}
    for d, t in rows:
        if d is not None:
            least[label[prints[t]]] = min(d, least.get(label[prints[t]], d))
    want = sorted(((d, prints[t], least[label[prints[t]]]) for d, t in rows), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == want
    assert near_duplicates(docs.limit(0)).collect() == []
