"""Remove byte strings that already occurred earlier in the corpus, by distributed prefix doubling.

A suffix array orders all positions by the text that follows them. Only the
first ``length`` bytes matter here, and only whether two positions share them,
so the doubling runs over equality names, drops a position as soon as its name
is unique, and stops once the names span ``length`` bytes:

1. Anchors. Every string of ``length`` bytes holds one anchor, the place whose
   ``length // 2`` bytes have the least name; equal strings have it at the same
   offset. Neighbouring strings mostly share their anchor, so one row stands
   for a run of starts, about one row for 25 bytes of text.
2. Spark brings rows of equal anchor names together. Within them, rows whose
   whole run has the same bytes rank by position: all but the first are repeats.
3. Anchors that occur with different surroundings are ranked again, by the
   names of their full strings, one per start.

Every task first ranks its own rows and passes on one row per name, so a
passage that a third of all documents share costs each task one row.
Names have 64 bits and count only together with the anchor's name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.names import byte_names, pair, sliding_minimum
from feedlake.session import checkpoint_dir, read_table, shuffles_removed

#: Bytes of text that are named at once, and rows that a task ranks at once.
PIECE, BLOCK = 1 << 20, 1 << 19
_PLACE = np.uint64((1 << 21) - 1)
#: What a row says: an anchor's run of starts; the same, seen with other
#: surroundings too; a repeat; a run to rank by full strings.
RUN, SHARED, REPEAT, OPEN = 0, 1, 2, 3
_ROWS = "name long, span long, doc long, place long, extent long, kind int"


def _power(length: int) -> int:
    return 1 << (length.bit_length() - 1)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Lists of (doc, tag, offset, bytes) of about ``PIECE`` bytes; long texts are cut so that no string is lost."""
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            text = (batch.column(1)[i].as_py() or "").encode()
            doc = batch.column(0)[i].as_py()
            tag = _tag(text)
            for at in range(0, max(1, len(text) - length + 1), PIECE // 2):
                part = text[at : at + PIECE // 2 + length - 1]
                if len(part) >= length:
                    held.append((doc, tag, at, part))
                    size += len(part)
                if size >= PIECE // 2:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _tag(text: bytes) -> int:
    """Tells apart texts that share a doc_id."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=2).digest(), "big")


def _place(start: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
    return (start.astype(np.int64) << 16) | tag


def _runs(piece: list[tuple[int, int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Of each run of starts with one anchor: the anchor's name, the run's name, doc, place and number of starts less one."""
    text = np.frombuffer(b"".join(p[3] for p in piece), np.uint8)
    gram = length // 2
    q, g = _power(length), _power(gram)
    short = byte_names(text, g)
    long = short
    for step in (g << i for i in range((q // g).bit_length() - 1)):
        long = pair(long[:-step], long[step:])
    grams = pair(short[: len(text) - gram + 1], short[gram - g :]) if gram > g else short
    least = sliding_minimum((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchor = (least & _PLACE).astype(np.int64)
    sizes = np.array([len(p[3]) for p in piece])
    ends = np.cumsum(sizes)
    for end in ends[:-1]:
        anchor[end - length + 1 : end] = -1  # strings across two documents
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    own = anchor[first] >= 0
    first, last = first[own], last[own]
    at = anchor[first]
    middle = (first + last) // 2 + (length - q) // 2
    shape = ((at - first) << 16 | (last - first)).astype(np.uint64)
    span = pair(pair(long[first], long[middle]), pair(long[last + length - q], shape))
    which = np.searchsorted(ends, first, side="right")
    starts = ends - sizes
    doc, tag, offset = (np.array([p[i] for p in piece], np.int64)[which] for i in range(3))
    return grams[at].view(np.int64), span.view(np.int64), doc, _place(first - starts[which] + offset, tag), last - first


def _first_of(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """In the given order, whether a row begins a new group of equal keys."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        k = key[order]
        new[1:] |= k[1:] != k[:-1]
    return new


def _later(order: np.ndarray, new: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """In the given order, whether a row starts later than the first of its group."""
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return (doc[order] != doc[first]) | (place[order] >> 16 != place[first] >> 16)


def _repeats(doc: np.ndarray, place: np.ndarray, extent: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Removed byte ranges as rows; touching ranges of a document are joined."""
    tag, start = place & 0xFFFF, place >> 16
    order = np.lexsort((start, tag, doc))
    doc, tag, start, end = doc[order], tag[order], start[order], (start + extent + length)[order]
    if not len(doc):
        return doc, start, end
    new = np.ones(len(doc), bool)
    # Starts ascend within a text and ranges have nearly one length, so neighbours tell where ranges touch.
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] > end[:-1])
    cut = np.flatnonzero(new)
    return doc[cut], _place(start[cut], tag[cut]), np.maximum.reduceat(end, cut) - start[cut]


def _batch(*columns: np.ndarray | int) -> pa.RecordBatch:
    size = max(len(c) for c in columns if isinstance(c, np.ndarray))
    names = ["name", "span", "doc", "place", "extent", "kind"]
    filled = [c if isinstance(c, np.ndarray) else np.full(size, c) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32 if n == "kind" else np.int64)) for n, c in zip(names, filled)], names)


def _spread(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A key for rows that need no company."""
    return pair(doc.view(np.uint64), place.view(np.uint64)).view(np.int64)


def _rank_runs(rows: list[tuple[np.ndarray, ...]], length: int) -> Iterator[pa.RecordBatch]:
    name, span, doc, place, extent = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((place, doc, span, name))
    new = _first_of(order, name, span)
    late = _later(order, new, doc, place)
    gone = order[late]
    d, p, e = _repeats(doc[gone], place[gone], extent[gone], length)
    if len(d):
        yield _batch(_spread(d, p), 0, d, p, e, REPEAT)
    left = order[~late]
    head = _first_of(left, name)
    group = np.cumsum(head) - 1
    spans = np.bincount(group, weights=_first_of(left, name, span))
    shared = spans[group] > 1
    rest = left[shared & ~head]
    if len(rest):
        yield _batch(_spread(doc[rest], place[rest]), 0, doc[rest], place[rest], extent[rest], OPEN)
    kept = shared <= head
    yield _batch(*(c[left[kept]] for c in (name, span, doc, place, extent)), np.where(shared[kept], SHARED, RUN))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in _pieces(batches, length):
            held.append(_runs(piece, length))
            size += len(held[-1][0])
            if size >= BLOCK:
                yield from _rank_runs(held, length)
                held, size = [], 0
        if held:
            yield from _rank_runs(held, length)

    return run


def _string_rows(length: int):
    """Names of all full strings of the open runs of each text."""

    def rank(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        name, doc, place = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((place, doc, name))
        new = _first_of(order, name)
        late = _later(order, new, doc, place)
        gone, left = order[late], order[~late]
        d, p, e = _repeats(doc[gone], place[gone], np.zeros(len(gone), np.int64), length)
        if len(d):
            yield _batch(_spread(d, p), 0, d, p, e, REPEAT)
        yield _batch(name[left], 0, doc[left], place[left], 0, RUN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, held, size = _power(length), [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                doc, text = batch.column(0)[i].as_py(), (batch.column(1)[i].as_py() or "").encode()
                data, tag = np.frombuffer(text, np.uint8), _tag(text)
                runs = batch.column(2)[i].values.flatten()
                place, extent = (np.asarray(c) for c in runs)
                place, extent = place[place & 0xFFFF == tag] >> 16, extent[place & 0xFFFF == tag]
                if not len(place):
                    continue
                # One row of bytes for each run, as wide as the widest, so that all are named together.
                for at in range(0, len(place), 4096):
                    first, more = place[at : at + 4096], extent[at : at + 4096]
                    width = int(more.max()) + length
                    taken = np.minimum(first[:, None] + np.arange(width), len(data) - 1)
                    names = byte_names(data[taken].ravel(), q)
                    names = np.append(names, np.zeros(q - 1, np.uint64)).reshape(len(first), width)
                    full = pair(names[:, : width - length + 1], names[:, length - q : width - q + 1])
                    own = np.arange(width - length + 1) <= more[:, None]
                    starts = (first[:, None] + np.arange(width - length + 1))[own]
                    held.append((full[own].view(np.int64), np.full(len(starts), doc), _place(starts, tag)))
                    size += len(starts)
                    if size >= BLOCK:
                        yield from rank(held)
                        held, size = [], 0
        if held:
            yield from rank(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the ranges from each text."""
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            text = (batch.column(1)[i].as_py() or "").encode()
            tag, kept, at, removed, spans = _tag(text), [], 0, 0, 0
            ranges = sorted((r["place"] >> 16, r["extent"]) for r in batch.column(2)[i].as_py() or () if r["place"] & 0xFFFF == tag)
            for start, extent in ranges:
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                    removed += extent
                    at = start + extent
                elif start + extent > at:
                    removed += start + extent - at
                    at = start + extent
            kept.append(text[at:])
            out.append((batch.column(0)[i].as_py(), b"".join(kept), len(text), removed, spans))
        names = ["doc", "kept", "n_bytes", "n_removed", "n_spans"]
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that also starts earlier.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Earlier means a smaller doc_id, or an earlier start in the same
    document; a null doc_id comes first. Strings are judged on the input and
    never cross documents. Null texts count as empty and short texts stay whole.
    Rows that share a doc_id are one document: neither is earlier than the other.
    Rows without one stand by a hash of their text; equal ones are one document.

    Returns ``doc_id, kept`` (the remaining UTF-8 bytes), ``n_bytes, n_removed,
    n_spans`` (maximal removed ranges), one row for each row of ``docs``.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    checkpoint_dir(docs.sparkSession)
    # The lowest quarter of all numbers stands for rows without an id, so that unlike texts never meet.
    text = F.col("text").cast("string")
    unnamed = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), text.alias("text"))

    group = Window.partitionBy("name").orderBy("span", "doc", "place")
    same = Window.partitionBy("name", "span").orderBy("doc", "place")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def later(rows: DataFrame) -> DataFrame:
        start = lambda c: F.shiftright(c, 16)
        return rows.withColumns({"doc0": F.first("doc").over(same), "place0": F.first("place").over(same)}).withColumn(
            "late", (F.col("doc") != F.col("doc0")) | (start("place") != start("place0"))
        )

    ranked = later(
        texts.mapInArrow(_anchor_rows(length), _ROWS).withColumn(
            "shared", (F.first("span").over(whole) != F.last("span").over(whole)) | (F.max("kind").over(whole) == SHARED)
        )
    )
    # The rows of all anchors take more room than the text, and nothing reads them again.
    with shuffles_removed(docs.sparkSession):
        decided = (
            ranked.where((F.col("kind") >= REPEAT) | F.col("late") | F.col("shared"))
            .select(
                "doc", "place",
                F.when((F.col("kind") < REPEAT) & F.col("late"), F.col("extent") + length).otherwise(F.col("extent")).alias("extent"),
                ((F.col("kind") == REPEAT) | ((F.col("kind") < REPEAT) & F.col("late"))).alias("repeat"),
            )
            .checkpoint()
        )
    ranges = F.collect_list(F.struct("place", "extent"))
    opened = decided.where("not repeat").groupBy("doc").agg(ranges.alias("runs"))
    strings = later(texts.join(opened, "doc").select("doc", "text", "runs").mapInArrow(_string_rows(length), _ROWS)).where(
        (F.col("kind") == REPEAT) | F.col("late")
    )
    found = decided.where("repeat").select("doc", "place", "extent").unionByName(
        strings.select("doc", "place", F.when(F.col("kind") == REPEAT, F.col("extent")).otherwise(F.lit(length)).alias("extent"))
    )
    return (
        texts.join(found.groupBy("doc").agg(ranges.alias("ranges")), "doc", "left")
        .select("doc", "text", "ranges")
        .mapInArrow(_cut, "doc long, kept binary, n_bytes long, n_removed long, n_spans long")
        .select(F.when(F.col("doc") >= -(2**62), F.col("doc")).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text (strings of 100 bytes), with the SHA-256 of what is left."""
    cleaned = without_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
