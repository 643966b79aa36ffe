"""Held-out accuracy of the toxicity model on made-up texts."""

import random
import zlib

from feedlake.llm.toxicity import toxicity_scores
from feedlake.session import read_table
from tests.conftest import data_dir


def test_learns_words_without_held_out_labels(spark, tmp_path):
    rng = random.Random(9)
    rude = ["grobbish", "snarfle", "plonkety"]  # made-up insults
    docs, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        own = [rng.choice("alpha beta gamma delta river stone cloud tree".split()) for _ in range(rng.randint(5, 60))]
        for _ in range(3 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(rude).upper())
        docs.append((i, " ".join(own), "x"))
        labels.append((i, 1, int(toxic)))
    docs += [(2000, None, "x"), (2001, "", "x"), (None, "river stone", "x"), (1, docs[1][1], "x")]
    labels += [(3, 1, None), (None, 1, 1), (3, 1, 0), (5000, 0, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in tested) >= 0.97 * len(tested)
    assert all(r.predicted == 0 for r in rows if r.doc_id in (2000, 2001, None))


def test_no_labels_and_no_documents(spark, tmp_path):
    spark.createDataFrame([(1, "text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity_scores(spark, str(tmp_path)).first().score == 0.5


def test_half_parts_toxic_from_clean(spark):
    """On held-out labels of the test tables, few toxic documents score under 0.5 and few clean ones over it."""
    labels = read_table(spark, data_dir("sf0.1"), "labels").where("toxic is not null").select("doc_id", "toxic")
    rows = toxicity_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    found = {y: [r.predicted for r in rows if r.toxic == y] for y in (0, 1)}
    assert sum(found[1]) >= 0.88 * len(found[1]) and sum(found[0]) <= 0.02 * len(found[0])
