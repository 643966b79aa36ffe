"""Clean a text corpus for training: drop toxic documents, near copies and benchmark leaks, redact personal data, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes what a stage returns as Parquet to the cluster's shared folder and gives
it to the next one, so a stage works on exactly what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, contamination, pii, simhash, toxicity
from feedlake.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learnt from the corpus' own labels scores under 0.5.

    Null and empty texts are scored as texts without words; repeated rows are judged alike.
    """
    weights = toxicity.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")), weights)
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, one with the smallest doc_id; unlike texts stay, whatever their ids."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten words in a row from a benchmark item; items of fewer words drop none.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    rows = docs.select(F.struct("*").alias("doc_id"), F.col("text").alias("text"))
    items = contamination.long_items(read_table(spark, tables_dir, "benchmark"), 10)
    found = contamination.find_benchmark_words(rows, items, window=10)
    return found.where(F.size("items") == 0).select("doc_id.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, repeated rows too, with personal data replaced by placeholders; null and empty texts stay."""
    return pii.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, with the text they decode to; null and empty texts have none. Repeated rows stay."""
    return bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), bpe.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
