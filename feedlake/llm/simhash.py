"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most two of 64 bits are linked, and linked
documents form groups. Candidates come from an embedding: each fingerprint maps
to the number of set bits in each of its 16 segments of four bits. Two
fingerprints differ in at least as many bits as the Manhattan distance of these
points, so linked ones lie within two steps on the grid and share a grid cell
one step from both. Fingerprints that share no cell with another are done; the
rest meet a second grid, over other segments.

The rest are verified exactly in the same way, on the bits themselves: two
fingerprints differ in at most two bits if and only if some fingerprint is at
most one bit from both. Grouping by that middle makes links without comparing
pairs, and a middle has at most 65 neighbours however large a group of copies is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.texts import map_column
from feedlake.operators.graph import connected_components
from feedlake.session import checkpoint_dir, read_table

#: Shingles hashed at once, so that a very long text needs little memory besides itself.
BLOCK = 1 << 18


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: each bit as in over half of the shingles' hashes; 0 without words.

    Words are parted by ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + size - 1]
        hashes = [digest(s, 42) for s in map(b" ".join, zip(*(part[i:] for i in range(size))))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits (0 to 4) of each four-bit segment, held in that segment."""
    bit = lambda i: F.shiftrightunsigned(fingerprint, i).bitwiseAND(F.lit(0x1111111111111111))
    return bit(0) + bit(1) + bit(2) + bit(3)


def _share_a_cell(fingerprints: DataFrame, point: Column) -> DataFrame:
    """Fingerprints whose point lies within one step of a grid cell that another's point is as near to."""
    steps = [0, *(sign << (4 * i) for i in range(16) for sign in (1, -1))]
    near = F.array(*(F.col("point") + F.lit(s) for s in steps))
    cells = fingerprints.select("fingerprint", point.alias("point")).select("fingerprint", F.explode(near).alias("cell"))
    crowded = cells.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b").select("cell")
    return cells.join(crowded, "cell", "left_semi").select("fingerprint").distinct()


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Components of distinct fingerprints (column ``fingerprint``) linked at ``max_bits`` or fewer differing bits.

    Returns ``fingerprint, component`` for fingerprints that have a link; all others stand alone.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    candidates = fingerprints.select("fingerprint")
    for turn in (0, 2):
        # Turned by half a segment, the bits form other segments: few fingerprints meet by chance in both grids.
        turned = F.shiftleft("fingerprint", turn).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - turn)) if turn else F.col("fingerprint")
        candidates = _share_a_cell(candidates, segment_counts(turned)).checkpoint()

    flips = [F.lit(0), *(F.lit(1 << i) for i in range(63)), F.lit(-(2**63))]
    balls = candidates.select("fingerprint", F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(f) for f in flips))).alias("middle"))
    # At two bits any neighbour of the middle links to all others; at one bit only the middle itself does.
    hub = F.min("fingerprint") if max_bits == 2 else F.max(F.when(F.col("fingerprint") == F.col("middle"), F.col("fingerprint")))
    links = (
        balls.groupBy("middle")
        .agg(hub.alias("src"), F.collect_list("fingerprint").alias("around"))
        .where("size(around) > 1 and src is not null")
        .select("src", F.explode("around").alias("dst"))
        .where("src != dst")
        .distinct()
        .checkpoint()
    )
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    return connected_components(nodes, links).select(F.col("id").alias("fingerprint"), "component")


def _fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with ``fingerprint`` in place of ``text``, written out."""
    checkpoint_dir(docs.sparkSession)
    wanted = docs.withColumn("text", F.col("text").cast("string"))
    return map_column(
        wanted, "text", lambda texts: [pa.array([simhash(t, shingle_words) for t in texts], pa.int64())], "fingerprint long"
    ).checkpoint()


def _with_component(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints with the ``component`` each belongs to: its own value if it has no link."""
    links = link_fingerprints(distinct.select("fingerprint"), max_bits)
    return distinct.join(links, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, fingerprint`` (long) and ``component_id``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. ``component_id`` is the smallest doc_id that the document reaches
    over links, its own included. Null texts count as empty; all texts without
    words share the fingerprint 0. A null doc_id is no component's name, unless
    all of the component's are null.
    """
    prints = _fingerprinted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words)
    linked = _with_component(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_bits)
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the smallest ``doc_id``, or without one if all are null.

    Groups follow from the texts alone, so unlike texts that share an id, or
    have none, all stay. A row is known by its id and a hash of id and text.
    """
    row_key = F.xxhash64("doc_id", F.col("text").cast("string"))
    prints = _fingerprinted(docs.select("doc_id", row_key.alias("row_key"), "text"), shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    linked = _with_component(prints.groupBy("fingerprint").agg(first, F.count(F.lit(1)).alias("n_rows")), max_bits)
    # Written out, so that a row with very many copies is joined by several tasks.
    kept = linked.groupBy("component").agg(F.min(F.struct("first", "n_rows")).alias("kept")).select("kept.first.doc_id", "kept.first.row_key", "kept.n_rows").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), row_key.alias("own_key"))
    found = rows.join(kept, (F.col("own_key") == F.col("row_key")) & F.col("own_id").eqNullSafe(F.col("doc_id")))
    # Only rows that share their fingerprint can be copies with the same id.
    repeated = found.where("n_rows > 1").dropDuplicates(["own_id", "own_key"])
    return found.where("n_rows = 1").select("row.*").unionByName(repeated.select("row.*"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint (three-word shingles) and near-duplicate group (two bits)."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
