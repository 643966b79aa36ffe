"""Mine collocations: phrases of two and three words that stand together more often than their parts suggest.

1. Texts become blocks of word numbers, each with its own list of words. The
   lists alone give all word counts.
2. Words frequent enough to be in a frequent phrase get numbers of their own,
   which are joined back to the lists. So no task needs the whole vocabulary.
3. Tasks count the phrases of their blocks in quotient filters, packed word
   numbers as keys. Spark brings rows of equal quotients together, where the
   filters merge. Phrases below the least count go there.
4. Joins with the counts of its parts give each phrase its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.quotient import ROWS, Layout
from feedlake.session import read_table, work_dir

#: Words of a block, bytes of text split at once, and keys that one quotient should hold at most.
BLOCK, SLICE, PER_QUOTIENT = 1 << 20, 1 << 22, 1 << 20
_BREAKS = b".,;:!?\n\v\f\r"
#: A-Z to lower case, tabs to blanks, and all marks that end a piece to line breaks.
_PLAIN = bytes(10 if c in _BREAKS else 32 if c == 9 else c for c in bytes(range(256)).lower())


class _Numbers(dict):
    """Numbers the words of one language as they come; ``words`` collects those of all languages."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({b"": -1, b"\n": 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self.words.append((self.lang, word))
        self[word] = len(self.words)
        return len(self.words)


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in parts that end at blanks, so that a very long one needs little memory besides itself."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``langs, words, counts`` and ``tokens``: numbers of words, with 0 between pieces."""

    def block() -> pa.RecordBatch:
        tokens = np.concatenate(held)
        counts = np.bincount(tokens, minlength=len(words) + 1)[1:]
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        texts = [w.decode() for _, w in words]
        columns = [one([lang for lang, _ in words], pa.string()), one(texts, pa.string()), one(counts.tolist(), pa.int64()), pa.array([tokens.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["langs", "words", "counts", "tokens"])

    words: list[tuple[str, bytes]] = []
    known: dict[str, _Numbers] = {}
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            lang, text = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            numbers = known.get(lang) or known.setdefault(lang, _Numbers(lang, words))
            for part in _slices(text.translate(_PLAIN).replace(b"\n", b" \n ") + b" \n"):
                tokens = np.fromiter(map(numbers.__getitem__, part.split(b" ")), np.int32)
                held.append(tokens[tokens >= 0])
                size += len(held[-1])
            if size >= BLOCK:
                yield block()
                words, known, held, size = [], {}, [], 0
    if held:
        yield block()


def _phrases(layout: Layout):
    """Count the phrases of blocks ``tokens, places, ids``: the number that each listed word has everywhere."""

    def filters(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(batch.num_rows):
                tokens = np.frombuffer(batch.column(0)[i].as_py(), np.int32)
                places, ids = (np.asarray(batch.column(c)[i].values) for c in (1, 2))
                number = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
                number[places + 1] = ids
                for at in range(0, len(tokens), BLOCK):
                    own = number[tokens[at : at + BLOCK + 2]]
                    two = np.flatnonzero((own[:-1] > 0) & (own[1:] > 0))
                    two = two[two < BLOCK]
                    yield layout.count(own[two], own[two + 1], np.zeros(len(two), np.uint64))
                    three = two[two + 2 < len(own)]
                    three = three[own[three + 2] > 0]
                    yield layout.count(own[three], own[three + 1], own[three + 2])

    return lambda batches: layout.gather(filters(batches))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1000000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: float = 0.5) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. Words are
    parted by blanks and tabs, with A-Z in lower case; phrases don't reach across
    ``.,;:!?`` or line breaks. Null texts count as empty, null languages as ``und``.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and
    ``r`` count the two parts at the cut with the lowest score, a million times
    ``a * a / (l * r)`` (of equal ones, the first cut). ``n`` is the language's
    number of words. A phrase goes if a longer one holding it occurs at least
    ``covered`` times as often. Ties go to the more frequent phrase, then in byte order.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    blocks = texts.mapInArrow(_blocks, "langs array<string>, words array<string>, counts array<long>, tokens binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts"))).select(
        "block", F.col("pos").alias("place"), F.col("col.langs").alias("lang"), F.col("col.words").alias("word"), F.col("col.counts").alias("n")
    )
    totals = listed.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    # Rows are numbered by partition and place; dealing the places in turn gives small numbers, from 1 on.
    parts = (words.agg(F.max(F.shiftright("row", 33))).first()[0] or 0) + 1
    words = words.select("lang", "word", "n", (F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) * parts + F.shiftright("row", 33) + 1).alias("id"))
    highest, size = words.agg(F.max("id"), F.sum("n")).first()
    layout = Layout(max(1, int(highest or 1).bit_length()), max(13, (2 * int(size or 1) // PER_QUOTIENT).bit_length()))

    ids = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    counted = (
        blocks.select("block", "tokens").join(ids, "block").select("tokens", "known.place", "known.id")
        .mapInArrow(_phrases(layout), ROWS)
        .repartition("quotient").sortWithinPartitions("quotient")
        .mapInArrow(layout.at_least(least), "first long, second long, third long, n long")
    )
    counted.write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    word = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    pairs = phrases.where("third = 0").withColumnRenamed("n", "a").join(words.select(F.col("id").alias("first"), "lang", F.col("word").alias("first_word"), F.col("n").alias("first_n")), "first").join(word("second"), "second")
    left = pairs.select("first", "second", "lang", F.concat_ws(" ", "first_word", "second_word").alias("start"), "first_n", F.col("a").alias("start_n"))
    right = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("last"), F.col("second_n").alias("last_n"), F.col("a").alias("end_n"))
    triples = phrases.where("third > 0").withColumnRenamed("n", "a").join(left, ["first", "second"]).join(right, ["second", "third"])
    longer = (
        phrases.where("third > 0")
        .select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"), "n")
        .groupBy("p.first", "p.second").agg(F.max("n").alias("longer"))
    )
    open_pairs = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(F.col("longer") < F.col("a") * covered, F.lit(True)))
    early, late = _score(F.col("a"), F.col("first_n"), F.col("end_n")), _score(F.col("a"), F.col("start_n"), F.col("last_n"))
    later = late < early
    scored = open_pairs.select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"),
        _score(F.col("a"), F.col("first_n"), F.col("second_n")).alias("score"),
    ).unionByName(triples.select(
        "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "a",
        F.when(later, F.col("start_n")).otherwise(F.col("first_n")).alias("l"),
        F.when(later, F.col("last_n")).otherwise(F.col("end_n")).alias("r"),
        F.least(early, late).alias("score"),
    ))
    # A language may hold most phrases: each of its slices first keeps its own best.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
