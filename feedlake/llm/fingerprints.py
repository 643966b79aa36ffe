r"""Fingerprint whole texts with Order MinHash, so that likeness of fingerprints follows edit distance.

Plain MinHash sees a text as a set. Order MinHash also sees repeats and order:

1. The k-mers of a text are its runs of five words, one for each word; the last
   ones are shorter. A character of a script without blanks is a word.
2. Equal k-mers are numbered by occurrence, so each counts on its own.
3. Its hash deals a k-mer to one of 64 bins. The two least of each bin, by hash
   and then by number, are selected, put back into text order and hashed
   together: one part of the fingerprint.

Two texts share a part only if the same k-mers stand there in the same order.
Everything runs as column expressions. Within a text, a k-mer is one whole
number: 38 bits of hash above 26 bits of position, so that sorting these deals,
numbers and orders them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.texts import let
from feedlake.session import read_table

#: Words of a k-mer, bins of a fingerprint (a power of two), and bits that hold a k-mer's position.
WORDS, BINS, PLACE = 5, 64, 26
_TOP = 64 - BINS.bit_length() + 1
_PLACES = (1 << PLACE) - 1
#: Stand at the end of each bin, so that every bin has two members.
_ENDS = 2 * [(b << _TOP) + (1 << _TOP) - 1 for b in range(-BINS // 2, BINS // 2)]
#: Characters of scripts without blanks: Thai to Burmese, Khmer, and from the East Asian radicals to the compatibility ideographs.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _words(text: Column) -> Column:
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.array_remove(F.split(spaced, r"[ \t-\r]"), "")


def _members(words: Column) -> Column:
    """The k-mers of an array of words with the ends of the bins: sorted by bin, hash and occurrence."""

    def kmer(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WORDS)))
        return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(i)

    return F.sort_array(F.concat(F.transform(words, kmer), F.array(*map(F.lit, _ENDS))))


def _parts(members: Column) -> Column:
    """The parts of a fingerprint from the sorted members of all bins: 1 to 65535, or 0 for an empty bin."""
    bin_of = lambda m: F.shiftright(m, _TOP)
    least = F.filter(members, lambda m, i: (i < 2) | (bin_of(F.get(members, i - 2)) != bin_of(m)))
    place = lambda m: m.bitwiseAND(F.lit(_PLACES))
    kmer = lambda m: F.shiftright(m, PLACE)

    def part(least: Column, i: Column) -> Column:
        a, b = least[i], least[i + 1]
        pair = F.when(place(a) <= place(b), F.xxhash64(kmer(a), kmer(b))).otherwise(F.xxhash64(kmer(b), kmer(a)))
        end = F.lit((1 << _TOP) - 1)
        return F.when(a.bitwiseAND(end) == end, F.lit(0)).otherwise(F.pmod(pair, F.lit(65535)).cast("int") + 1)

    return let(least, lambda found: F.transform(F.sequence(F.lit(0), F.lit(2 * BINS - 2), F.lit(2)), lambda i: part(found, i)))


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of 64 whole numbers.

    Equal texts have equal fingerprints; blanks don't count. Null and empty
    texts have 64 zeros. Beyond 67 million words positions start anew, which
    may change the order within a part but never differs between equal texts.
    """
    return let(let(_words(F.coalesce(text.cast("string"), F.lit(""))), _members), _parts)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts, 0 to 1, among those that either fingerprint has; 1 if neither has any."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: F.when((x == y) & (x > 0), 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    used = F.aggregate(F.zip_with(a, b, lambda x, y: F.when((x > 0) | (y > 0), 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 256 lowercase hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows in order of ``key``; the first follows the last.

    Rows are dealt to ranges of keys. The first row of each range also goes to
    the range before it, so one shuffle brings all neighbours together. ``key``
    is a whole number without nulls; rows sharing one stand in order of ``columns``' hash.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key).repartitionByRange(ranges, key)
    # One number for each range reaches the driver.
    firsts = sorted(r[0] for r in keys.groupBy(F.spark_partition_id().alias("range")).agg(F.min(key).alias("first")).select("first").collect())
    if not firsts:
        return docs.withColumn("next", F.struct(*columns))
    bounds, last = F.array(*(F.lit(f).cast("long") for f in firsts)), len(firsts) - 1
    steps = F.array(*(F.lit(1 << b) for b in range(last.bit_length(), -1, -1)))
    beyond = lambda at: F.coalesce(F.get(bounds, at) <= F.col(key), F.lit(False))
    own = F.aggregate(steps, F.lit(0), lambda n, s: F.when(beyond(n + s), n + s).otherwise(n))
    dealt = docs.withColumn("range", own)
    before = F.when(F.col("range") == 0, F.lit(last)).otherwise(F.col("range") - 1)
    seats = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")))
    guests = F.array(F.struct(before.alias("range"), F.lit(True).alias("guest")))
    seat = F.when(F.get(bounds, F.col("range")) == F.col(key), F.concat(seats, guests)).otherwise(seats)
    placed = dealt.withColumn("tie", F.xxhash64(*columns)).withColumn("seat", F.explode(seat))
    order = Window.partitionBy("seat.range").orderBy("seat.guest", key, "tie")
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not seat.guest").select(*docs.columns, "next")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited form of it, and how alike they are.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. The edit replaces the last quarter of the characters by the first
    as many (or all) of the next document's. Documents stand by doc_id, null
    first; rows that share one stand in a fixed order. Null texts count as empty.

    Returns ``doc_id, text, edited, fingerprint, edited_fingerprint, near_edited``
    and ``near_next`` (likeness to the next document), one row for each row of ``docs``.
    """
    none = -(2**63)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("doc"), text.alias("text"))
    marked = with_next(texts.withColumn("fingerprint", order_minhash(F.col("text"))), "doc", ["text", "fingerprint"])
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring(F.col("next.text"), F.lit(1), quarter))
    return (
        marked.withColumn("edited", edited)
        .withColumn("edited_fingerprint", order_minhash(F.col("edited")))
        .select(
            F.when(F.col("doc") != none, F.col("doc")).alias("doc_id"), "text", "edited", "fingerprint", "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of a text with its last quarter replaced, and their likeness."""
    return compare_with_edits(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
