"""Exact top-k inner-product search by distributed histogram selection.

All candidates are scored against a block of queries. A histogram of the scores
of each query tells in which score range its k-th best value lies; the next
round splits that range, until the value itself is known. Candidates at or
above it are then returned, ties going to the smaller id. Only counts reach the
driver, and per task only those of its own best scores: the k-th best of a part
is never above the k-th best of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.session import read_table, work_dir

#: Queries scored at once; each needs a few numbers on the driver and in every task.
BLOCK = 2048
#: Ranges into which a round splits the scores (as a power of two), and vectors scored at once.
SPLIT_BITS, ROWS = 9, 512


def quantised(vector: str = "embedding", scale: int = 256):
    """Each component x as floor(scale * x), a whole number; null if the vector or a component is null or not finite."""
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, whole)


def _scored(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(numbers of the queries, ids of the candidates, scores); only vectors of one length meet."""
    sizes = np.array([len(q) for q in queries])
    stacked = {n: (np.flatnonzero(sizes == n), np.stack([q for q in queries if len(q) == n])) for n in set(sizes.tolist())}
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            vectors = batch.column(1)
            lengths, own = np.diff(vectors.offsets.to_numpy()), np.asarray(batch.column(0))
            flat = np.asarray(vectors.flatten())
            starts = np.cumsum(lengths) - lengths
            for n, (which, matrix) in stacked.items():
                rows = np.flatnonzero(lengths == n)
                if len(rows):
                    taken = flat[starts[rows][:, None] + np.arange(n)]
                    # Products of whole numbers are exact in floating point as long as sums stay under 2**53.
                    exact = n * float(np.abs(taken).max(initial=0)) * float(np.abs(matrix).max(initial=0)) < 2**53
                    scores = (matrix.astype(float) @ taken.T.astype(float)).astype(np.int64) if exact else matrix @ taken.T
                    yield which, own[rows], scores


def _histogram(ids: np.ndarray, queries: list[np.ndarray], low: np.ndarray, bits: int, k: int):
    """Counts of scores by range of ``2 ** bits`` from ``low`` on; scores above the last range count in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = 1 << SPLIT_BITS
        counts = np.zeros((len(ids), ranges), np.int64)
        for which, own, scores in _scored(batches, queries):
            place = np.minimum((scores - low[which, None]) >> bits, ranges - 1)
            use = (place >= 0) & (own != ids[which, None])
            flat = (np.arange(len(which))[:, None] * ranges + place)[use]
            counts[which] += np.bincount(flat, minlength=len(which) * ranges).reshape(len(which), ranges)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_pydict({"query": pa.array(query), "place": pa.array(place), "n": pa.array(counts[query, place])})

    return run


def _at_least(ids: np.ndarray, queries: list[np.ndarray], limit: np.ndarray, k: int):
    """The task's ``k`` best of the scores at or above each query's limit, so that ties with one common vector stay few."""

    def best(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query, own, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((own, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        kept = order[np.arange(len(order)) - first < k]
        return tuple(np.concatenate(c)[kept] for c in zip(*found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [(np.zeros(0, np.int64), ) * 3], 0
        for which, own, scores in _scored(batches, queries):
            q, v = np.nonzero((scores >= limit[which, None]) & (own != ids[which, None]))
            found.append((which[q], own[v], scores[q, v]))
            size += len(q)
            if size > 1 << 20:
                found, size = [best(found)], 0
        query, own, score = best(found)
        yield pa.RecordBatch.from_pydict({"query_id": pa.array(ids[query]), "vec_id": pa.array(own), "score": pa.array(score)})

    return run


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: list[np.ndarray], reach: int, k: int) -> DataFrame:
    """Candidates at or above each query's k-th best score."""
    low = np.full(len(ids), -reach, np.int64)
    bits = max(0, (2 * reach + 1).bit_length() - SPLIT_BITS)  # the width of a range is 2 ** bits
    while True:
        found = (
            vectors.mapInArrow(_histogram(ids, queries, low, bits, k), "query long, place long, n long")
            .groupBy("query", "place").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(ids), 1 << SPLIT_BITS), np.int64)
        counts[np.asarray(found["query"]), np.asarray(found["place"])] = np.asarray(found["n"])
        upto = counts[:, ::-1].cumsum(1)[:, ::-1]
        place = np.maximum((upto >= k).sum(1) - 1, 0)  # the highest range with k scores in or above it; the lowest if there are fewer
        low = low + (place << bits)
        if not bits:
            return vectors.mapInArrow(_at_least(ids, queries, low, k), "query_id long, vec_id long, score long")
        bits = max(0, bits - SPLIT_BITS)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` (a whole number) and ``vector`` (whole numbers,
    null to leave the row out); other columns are ignored. Ties go to the smaller
    vec_id. A query is not its own candidate; with fewer candidates all are
    returned. Rows without an id take no part; rows that share an id are
    candidates of others one by one, and as a query the least vector counts.
    Only vectors of equal length are compared.
    """
    use = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).dropna()
    vectors = use(vectors)
    queries = use(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    reach = F.coalesce(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)")), F.lit(0.0))
    longest, n = vectors.agg(reach).first()[0], queries.count()
    blocks = -(-n // BLOCK) or 1
    folder = work_dir(queries.sparkSession, "nearest")
    for b in range(blocks):
        # Blocks of bounded size, each written before the next is read: the driver never holds more than one.
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect()
        if not rows:
            continue
        ids, own = np.array([r.vec_id for r in rows], np.int64), [np.array(r.vector, np.int64) for r in rows]
        most = max(longest, *(float((q.astype(float) ** 2).sum()) for q in own))  # bounds every inner product
        if most >= 2**62:
            raise ValueError("inner products exceed 64 bits")
        _search_block(vectors, ids, own, int(most) + 1, k).write.mode("append").parquet(folder)
    if not n:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = queries.sparkSession.read.parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by inner product in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantised().alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
