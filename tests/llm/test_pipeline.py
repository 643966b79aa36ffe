"""The corpus pipeline on a small made-up corpus: each stage's decision takes effect and clean documents stay."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(14)
    names = "alpha beta gamma delta river stone cloud tree north wind green small house".split()
    text = lambda n=60: " ".join(rng.choice(names) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))
    rude = lambda: text(20) + " grobbish snarfle plonkety " + text(20)  # made-up insults
    docs = [(i, rude() if i % 4 == 0 else text(), "en", "s1") for i in range(400)]
    passage = text(15)
    docs += [(500, docs[1][1], "en", "s2"), (501, text() + " " + passage, "en", "s1"), (502, text() + " mail a@b.test", "en", "s1")]
    docs += [(503, text(), "en", "s1")] * 2 + [(504, None, "en", None), (505, "", None, "s1"), (None, text(), "en", "s1")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The second item is a single common word, which must not drop anything.
    spark.createDataFrame([(1, passage), (2, "river"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(by_id)
    clean = {i for i in range(400) if i % 4} | {502, 503, 504, None}
    assert by_id.keys() == clean
    assert by_id[502].decoded.endswith("mail</w> [</w> email</w> ]</w>") and list(by_id[504].ids) == []


def test_unlike_texts_stay_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(3)
    text = lambda: " ".join(str(rng.random()) for _ in range(40))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, e), (8, e), (None, e), (7, None), (None, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    want = [(None, a), (None, b), (7, c), (7, d), (8, e), (7, None)]
    assert sorted(map(str, (tuple(r)[:2] for r in out.collect()))) == sorted(map(str, want))
