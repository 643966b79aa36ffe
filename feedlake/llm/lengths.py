"""Exact token-length statistics of a corpus from one histogram.

Documents are counted by encoded length. From the counts of the longer lengths,
summed from the top, every context limit can be answered: how many documents it
cuts, how many tokens it keeps, and which quantile it is. The histogram has as
many rows as there are different lengths, whatever the corpus' size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.bpe import encoder, vocabulary
from feedlake.llm.texts import map_column
from feedlake.session import checkpoint_dir, read_table

#: Neighbouring lengths whose sums are formed together.
GROUP = 1024


def count_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens``; null and empty texts have none."""
    return map_column(docs, text, lambda texts: [pa.array([len(encoder(definition).encode(t)) for t in texts], pa.int64())], "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs in ``n_tokens`` (null counts as 0), taken as a context limit:

    ``context_limit``, ``n_docs`` of exactly this length, ``n_longer`` documents
    that the limit cuts, ``tokens_kept`` if every document is cut at the limit,
    ``tokens_total`` of documents up to this length, and ``share``, the part of
    documents that fit: the limit is the q-quantile for each q up to its share and
    above that of the next smaller limit.
    """
    checkpoint_dir(lengths.sparkSession)
    # The histogram is read twice below, and the texts should be encoded once.
    counts = (
        lengths.groupBy(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("context_limit"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .select("*", (F.col("context_limit") * F.col("n_docs")).alias("n_tokens"), F.expr(f"context_limit div {GROUP}").alias("part"))
        .checkpoint()
    )
    # Sums within a part, then over whole parts, so that no task gets all lengths.
    sums = [F.sum(c).alias(f"part_{c}") for c in ("n_docs", "n_tokens")]
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = counts.groupBy("part").agg(*sums).select(
        "part",
        F.coalesce(F.sum("part_n_docs").over(upto), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("part_n_tokens").over(upto), F.lit(0)).alias("tokens_before"),
        F.sum("part_n_docs").over(everything).alias("docs_all"),
    )
    within = Window.partitionBy("part").orderBy("context_limit")
    fit = F.col("docs_before") + F.sum("n_docs").over(within)
    total = F.col("tokens_before") + F.sum("n_tokens").over(within)
    return counts.join(parts, "part").select(
        "context_limit",
        "n_docs",
        (F.col("docs_all") - fit).alias("n_longer"),
        (total + F.col("context_limit") * (F.col("docs_all") - fit)).alias("tokens_kept"),
        total.alias("tokens_total"),
        (fit / F.col("docs_all")).alias("share"),
    )


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """``length_table`` answers for any context limits, also for lengths that no document has."""
    wanted = table.sparkSession.createDataFrame([(n,) for n in sorted(set(limits))], "wanted long")
    size = table.agg(F.sum("n_docs").alias("docs_all"))
    below = table.join(F.broadcast(wanted), F.col("context_limit") <= F.col("wanted")).groupBy("wanted").agg(
        F.sum("n_docs").alias("fit"), F.max("tokens_total").alias("total")
    )
    fit, total = F.coalesce("fit", F.lit(0)), F.coalesce("total", F.lit(0))
    longer = F.coalesce("docs_all", F.lit(0)) - fit
    return wanted.join(below, "wanted", "left").join(F.broadcast(size)).select(
        F.col("wanted").alias("context_limit"), longer.alias("n_longer"), (total + F.col("wanted") * longer).alias("tokens_kept")
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token-length table of all documents."""
    return length_table(count_tokens(read_table(spark, tables_dir, "documents").select("text"), vocabulary()))
