"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, neighbouring word pairs and pairs with one word
between them; each counts once per document. FTRL-proximal keeps a learning rate
for every feature, and its L1 term leaves most weights at zero, so what remains
is small enough to send to every task. Tasks learn from shares of the labelled
rows, and the mean of their weights is the model.

Few documents are toxic, and strong L1 holds weights back, so raw scores lie too
low. The constant weight is therefore set so that 0.5 parts toxic from clean
rows best, among training rows scored by weights learnt without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.texts import map_column, words
from feedlake.session import read_table

#: The feature space has 2 ** FEATURE_BITS hashed features and the constant one.
FEATURE_BITS = 20
#: Labelled rows used for training, at most (in expectation, chosen by a hash of the id), and rows that one task learns from.
TRAINING_ROWS, SHARE = 40_000, 10_000
#: FTRL-proximal: learning rate and its smoothing, L1 and L2 strength, passes over the rows.
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 10.0, 1.0, 3
#: Log-odds by which a text without words stays under a score of 0.5, at least.
MARGIN = 0.1


def hashed(text: str | None) -> np.ndarray:
    """The hashed features of a text in any order, repeats included."""
    own = words(text)
    one = np.fromiter(map(crc32, own), np.uint64, len(own))
    odd = np.uint64(0x9E3779B97F4A7C15)
    spread = one * odd
    found = np.concatenate((spread, (spread[:-1] + one[1:]) * odd, (spread[:-2] + one[2:] + np.uint64(1)) * odd))
    found >>= np.uint64(64 - FEATURE_BITS)
    return found.view(np.int64)


def features(text: str | None) -> np.ndarray:
    """The distinct features of a text, the constant one last."""
    return np.append(np.unique(hashed(text)), 1 << FEATURE_BITS)


def learn(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights of all features after ``PASSES`` passes of FTRL-proximal over (features, label)."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.sign(z[at]) * np.minimum(L1 - np.abs(z[at]), 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = np.sqrt(n[at] + error * error)
            z[at] += error - (grown - np.sqrt(n[at])) / ALPHA * w
            n[at] += error * error
    return weights(slice(None))


def parting(scores: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that part toxic from clean best: the largest difference of the shares found and falsely found.

    0 if no cut is better than none.
    """
    order = np.argsort(scores, kind="stable")
    scores, toxic = scores[order], labels[order] == 1
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    gain = np.cumsum(~toxic) / (~toxic).sum() - np.cumsum(toxic) / toxic.sum()
    gain = np.where(scores[1:] > scores[:-1], gain[:-1], 0)
    best = int(gain.argmax())
    return float(scores[best] + scores[best + 1]) / 2 if gain[best] > 0 else 0.0


def learn_centred(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """As :func:`learn`, with the constant weight set by halves of the examples that score each other."""
    w, halves = learn(examples), (examples[::2], examples[1::2])
    scores = []
    for own, other in (halves, halves[::-1]):
        half = learn(own)
        scores += [half[at].sum() for at, _ in other]
    cut = parting(np.array(scores), np.array([y for part in halves[::-1] for _, y in part]))
    # A text without words shows nothing toxic, so it stays under 0.5.
    w[-1] -= max(cut, w[-1] + MARGIN) if cut else 0
    return w


def _learn_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(o, features(t).astype(np.int32), y) for b in batches for o, t, y in zip(*(b.column(c).to_pylist() for c in ("turn", "text", "label")))]
    if rows:
        rows.sort(key=lambda r: (r[0], len(r[1])))
        w = learn_centred([(at, y) for _, at, y in rows])
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(used), "weight": pa.array(w[used])})


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learnt from ``labelled``: ``doc_id, text`` and ``label`` (0 or 1; rows without one are left out)."""
    rows = labelled.select(F.xxhash64("doc_id").alias("turn"), F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label"))
    rows = rows.where("label in (0, 1)")
    shares = max(1, round(rows.count() / SHARE))
    learnt = rows.repartition(shares, F.pmod("turn", F.lit(shares))).mapInArrow(_learn_share, "feature long, weight double")
    found = learnt.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[np.asarray(found["feature"])] = np.asarray(found["weight"]) / shares
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text column by ``score``, 0 to 1; null and empty texts get the score of a text without words."""
    used = np.flatnonzero(weights)
    values = weights[used].astype(np.float32)

    def scores(texts: list[str | None]) -> list[pa.Array]:
        dense = np.zeros(len(weights), np.float32)
        dense[used] = values
        sums = np.full(len(texts), float(dense[-1]))
        for i, text in enumerate(texts):
            found = hashed(text)
            found = found[dense[found] != 0]  # few features have a weight
            if len(found):
                sums[i] += dense[np.unique(found)].sum(dtype=float)
        return [pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))]

    return map_column(docs, text, scores, "score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """A toxicity model from the ``toxic`` labels that are not held out, on at most about ``TRAINING_ROWS`` documents."""
    usable = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")).dropna().distinct()
    part = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    # The chosen labels are few enough, by their limit, to meet the texts where these lie.
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from its own corpus' labels without the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = score(docs.withColumn("held_out", held_out()), weights)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
