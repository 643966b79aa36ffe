"""Compress vectors to short codes by product quantisation, with LAESA pivots to save distance evaluations.

A vector is cut into equal parts; each part is replaced by the index of the
nearest entry in the codebook of its position. Codebooks are trained in rounds:
assign all parts, then move each entry to the mean of its parts.

The distances from every part to a few fixed pivots are computed once and
stored. By the triangle inequality, a part and an entry are at least as far
apart as their distances to any pivot differ. Each round computes only the
entries' distances to the pivots; a part then tries the entries in order of
these bounds and stops when the next bound is above the best distance so far.
Distances themselves are exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.topk import quantised
from feedlake.session import read_table, work_dir

#: Pivots of each part position, and vectors coded at once.
PIVOTS, ROWS = 4, 2048


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _choose_pivots(entries: np.ndarray) -> np.ndarray:
    """For each part position, entries that lie far from each other: each new one is farthest from those before."""
    chosen = []
    for own in entries.astype(float):
        picked = [0]
        for _ in range(min(PIVOTS, len(own)) - 1):
            far = ((own[:, None] - own[picked]) ** 2).sum(2).min(1)
            picked.append(int(far.argmax()))
        chosen.append(own[picked])
    return np.stack(chosen)


def _to_pivots(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances [position, part, pivot] from parts [position, part, component] to the pivots of their position."""
    return np.sqrt(((parts.astype(float)[:, :, None] - pivots[:, None]) ** 2).sum(3))


def nearest_entries(own: np.ndarray, entries: np.ndarray, to_pivots: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts of one position, the index of the nearest entry (ties: the lower) and the squared distance.

    ``to_pivots`` and ``between`` hold the parts' and the entries' distances to the pivots.
    """
    bound = np.zeros((len(own), len(entries)))
    for p in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bound)
    # Slightly lowered, so that rounding never hides an entry; equal distances are all looked at.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    order = np.argsort(bound, axis=1)
    best, index = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), np.int64)
    open_rows = np.arange(len(own))
    for step in range(len(entries)):
        tried = order[open_rows, step]
        near = bound[open_rows, tried] <= best[open_rows]
        open_rows, tried = open_rows[near], tried[near]
        if not len(open_rows):
            break
        distance = ((own[open_rows] - entries[tried]) ** 2).sum(1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (tried < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = distance[better], tried[better]
    return index, best


class _Coder:
    """Codes batches of rows ``vector, to_pivots`` with the given codebooks [position, entry, component]."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.between = entries, _to_pivots(entries, pivots)

    def code(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Batches with their parts [position, row, component], indexes and squared distances [position, row]."""
        n, _, width = self.entries.shape
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                parts = _matrix(batch.column("vector"), n * width).reshape(-1, n, width).transpose(1, 0, 2)
                known = _matrix(batch.column("to_pivots"), n * self.between.shape[2]).reshape(-1, n, self.between.shape[2]).transpose(1, 0, 2)
                found = [nearest_entries(*own) for own in zip(parts, self.entries, known, self.between)]
                yield batch, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each entry its number of parts, and the sums of their components."""
        n, size, width = self.entries.shape
        total = np.zeros((n * size, width + 1), np.int64)
        for _, parts, index, _ in self.code(batches):
            slots = (index + np.arange(n)[:, None] * size).ravel()
            np.add.at(total, slots, np.concatenate([np.ones((n, parts.shape[1], 1), np.int64), parts], 2).reshape(-1, width + 1))
        slot = np.flatnonzero(np.repeat(total[:, 0] > 0, width + 1))
        yield pa.RecordBatch.from_pydict({"slot": pa.array(slot), "total": pa.array(total.ravel()[slot])})

    def codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, index, distance in self.code(batches):
            codes = pa.array(index.T.astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "codes": codes, "error": pa.array(distance.sum(0))})


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes`` and ``error`` of each vector, and the codebooks [position, entry, component].

    ``vectors`` has ``vec_id`` (a whole number), ``label`` and ``vector`` (whole
    numbers, null to leave the row out); other columns are ignored. The vectors
    with the smallest ids are the first entries (null ids last; of rows with one
    id, the lesser vector first). A mean is rounded down; entries without parts stay. ``codes`` holds
    an entry's index for each part, ties going to the lower, ``error`` the
    summed squared distances. Only vectors of the commonest length that can be
    cut into ``parts`` take part (of equally common ones, the greatest); without any, the codebooks are empty.
    """
    spark = vectors.sparkSession
    use = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("vector").cast("array<long>").alias("vector"))
    sizes = use.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).where(f"size > 0 and size % {parts} = 0")
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, codes array<int>, error long"
    if common is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    use = use.where(F.size("vector") == common["size"])
    width = common["size"] // parts
    first = use.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    # Squared distances stay within 64 bits if components do not differ by more than this.
    reach = use.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0]
    if common["size"] * (2 * reach) ** 2 >= 2**63:
        raise ValueError("squared distances exceed 64 bits")
    pivots = _choose_pivots(books)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("vector"), parts * width).reshape(-1, parts, width).transpose(1, 0, 2)
            far = _to_pivots(own, pivots).transpose(1, 0, 2).reshape(batch.num_rows, -1)
            yield batch.append_column("to_pivots", pa.array(list(far), pa.list_(pa.float64())))

    folder = work_dir(spark, "vectors")
    use.mapInArrow(measure, f"vec_id long, label {label}, vector array<long>, to_pivots array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    for _ in range(rounds):
        # One number for each component of each entry reaches the driver.
        sums = stored.select("vector", "to_pivots").mapInArrow(_Coder(books, pivots).sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(parts * len(first) * (width + 1), np.int64)
        total[[r.slot for r in sums]] = [r.total for r in sums]
        total = total.reshape(parts, len(first), width + 1)
        books = np.where(total[:, :, :1] > 0, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)
    return stored.mapInArrow(_Coder(books, pivots).codes, schema), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's 16-byte code, its error, the summed error of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", quantised().alias("vector"))
    coded, books = compress(vectors)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
