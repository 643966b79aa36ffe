"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items. A
shift table says, for each pair of neighbouring words, how far the search may
jump: a pair that no pattern holds lets it skip nine words at once. Where a pair
ends a pattern, the bucket of patterns with that ending is compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.texts import ROWS, words
from feedlake.session import read_table, work_dir

#: Characters of benchmark text whose patterns a task holds at once; larger benchmarks are searched in several blocks.
BLOCK_CHARS = 4_000_000


class Patterns:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], list[int]]):
        self.size = size
        self.block = min(2, size)
        self.skip = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[int]]] = {}
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                pair = window[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.skip), size - end)
            self.buckets.setdefault(window[-self.block :], {})[window] = items

    def search(self, text: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Starts of all occurrences, in order, with the items that hold the pattern."""
        size, skip, shift = self.size, self.skip, self.shift.get
        end, total, two = size - self.block, len(text) - self.block + 1, self.block == 2
        while end < total:
            pair = (text[end], text[end + 1]) if two else (text[end],)
            step = shift(pair, skip)
            if step:
                end += step
                continue
            start = end + self.block - size
            items = self.buckets[pair].get(tuple(text[start : start + size]))
            if items is not None:
                yield start, items
            end += 1


def compile_patterns(items: list[str | None], window: int) -> list[Patterns]:
    """Patterns of all windows of the items, by length; an item of fewer words is one shorter pattern."""
    by_size: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
    for k, item in enumerate(items):
        own = words(item)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            found = by_size.setdefault(size, {}).setdefault(tuple(own[start : start + size]), [])
            if not found or found[-1] != k:
                found.append(k)
    return [Patterns(size, windows) for size, windows in sorted(by_size.items())]


def _search(ids: list[str], texts: list[str | None], window: int, last: bool):
    """Add the hits of one block of items to the columns ``hits`` (starts and ends of runs of words, in turn) and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = compile_patterns(texts, window)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                hits, items, sizes = [], [], []
                for text, known, named in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                    own, found, spans = words(text), set(), list(zip(known[::2], known[1::2]))
                    for p in patterns:
                        for start, which in p.search(own):
                            found.update(which)
                            if spans and spans[-1][0] <= start <= spans[-1][1]:
                                spans[-1] = (spans[-1][0], max(spans[-1][1], start + p.size))
                            else:
                                spans.append((start, start + p.size))
                    merged: list[int] = []
                    for start, end in sorted(spans):
                        if merged and start <= merged[-1]:
                            merged[-1] = max(merged[-1], end)
                        else:
                            merged += start, end
                    hits.append(merged)
                    items.append([*named, *(ids[k] for k in found)])
                    sizes.append(len(own))
                out = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "hits", "items", "n_words")}
                out |= {} if last else {"text": batch.column("text")}
                out |= {"hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string())), "n_words": pa.array(sizes, pa.int64())}
                yield pa.RecordBatch.from_pydict(out)

    return run


def long_items(benchmark: DataFrame, least_words: int) -> DataFrame:
    """Items of at least that many words; shorter ones, such as a bare "yes", say little about a leak."""
    return benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))) >= least_words)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words``, the matched word ranges ``hits`` and the matched ``items``, for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A document word counts as hit if any
    occurrence of a window covers it. ``hits`` lists start and end (exclusive) of
    each run of hit words in turn; ``items`` names, as sorted text without
    repeats, the items with an occurring window (a null id as an empty text).
    Null and empty texts have no words and match nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("string").alias("text")).where(
        "text is not null"
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    folder = work_dir(docs.sparkSession, "benchmark-hits")
    found = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.expr("array()").cast("array<int>").alias("hits"), F.expr("array()").cast("array<string>").alias("items")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    for k in range(blocks):
        # A block holds a bounded share of the benchmark, however large it is.
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        last = k == blocks - 1
        schema = f"doc_id {kind}, {'' if last else 'text string, '}hits array<int>, items array<string>, n_words long"
        found = found.mapInArrow(_search([r.id for r in rows], [r.text for r in rows], window, last), schema)
        if not last:
            # Written out, so that neither a task nor the plan holds more than one block.
            found.drop("n_words").write.parquet(f"{folder}/{k}")
            found = docs.sparkSession.read.parquet(f"{folder}/{k}")
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages (ten words in a row), how many of their words, and from which items."""
    found = find_benchmark_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (n, x) -> x - n)")  # of alternating starts and ends: the summed lengths
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    ).withColumn("contaminated", F.col("n_hit") > 0)
