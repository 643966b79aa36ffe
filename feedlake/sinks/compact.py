"""Merge the many small data files that frequent loads leave into few large ones.

Only partitions with more files than their size calls for are rewritten, in two
steps, so that a stop never loses or doubles a row:

1. The rows of these partitions are written aside, files packed by size.
2. Spark overwrites the partitions with the rows that lie aside.

A run that stopped in step 2 left complete rows aside; the next run starts by
repeating that step. Nothing else may write to the table in between.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.sources.manifest import list_files
from feedlake.stores import open_store

#: Bytes for which a partition may have one data file.
FILE_BYTES = 128 << 20
_ASIDE = "_compaction"


def data_files(spark: SparkSession, location: str) -> DataFrame:
    """The table's data files: ``folder`` (of the partition), ``uri`` and ``length``."""
    visible = ~F.col("path").rlike("(^|/)[_.]")
    return list_files(spark, location).where(visible & F.col("path").endswith(".parquet")).select(
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"), "uri", "length"
    )


def crowded_partitions(files: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Partitions with more than one data file for each started ``file_bytes`` of their data."""
    sizes = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes"))
    return sizes.where(F.col("n_files") > F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)))


def _replace_partitions(spark: SparkSession, location: str, partition: str, schema: StructType, aside: str) -> None:
    rows = spark.read.schema(schema).options(basePath=aside, timeZone="UTC").parquet(aside)
    rows.write.partitionBy(partition).mode("overwrite").options(partitionOverwriteMode="dynamic", timeZone="UTC").parquet(location)
    filesystem, folder = open_store(aside)
    with filesystem.open_output_stream(f"{folder}/_REPLACED"):
        pass


def _left_aside(location: str) -> list[str]:
    """Rows that a stopped run had completely written aside but not yet put in place."""
    filesystem, folder = open_store(f"{location}/{_ASIDE}")
    exists = lambda path: filesystem.get_file_info(path).type != fs.FileType.NotFound
    runs = [info.base_name for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    return [f"{location}/{_ASIDE}/{r}" for r in sorted(runs) if exists(f"{folder}/{r}/_SUCCESS") and not exists(f"{folder}/{r}/_REPLACED")]


def rewrite_partitions(spark: SparkSession, location: str, partition: str, schema: StructType, rows: DataFrame) -> None:
    """Replace the partitions that ``rows`` fall into by these rows, which may come from the table itself."""
    aside = f"{location}/{_ASIDE}/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(partition).option("timeZone", "UTC").parquet(aside)
    _replace_partitions(spark, location, partition, schema, aside)


def finish_rewrites(spark: SparkSession, location: str, partition: str, schema: StructType) -> None:
    """Put in place what a stopped rewrite left aside."""
    for aside in _left_aside(location):
        _replace_partitions(spark, location, partition, schema, aside)


def compact_files(spark: SparkSession, location: str, partition: str, schema: StructType | None = None, file_bytes: int = FILE_BYTES) -> int:
    """Compact a Parquet table that is partitioned by one column; returns the number of partitions rewritten.

    Rows, column names and types stay the same. ``schema`` is the table's, if
    its files differ in theirs. Merged files hold up to twice ``file_bytes`` of
    the small ones, since the same rows take less room in one file.
    """
    location = location.rstrip("/")
    if schema is None:
        schema = spark.read.option("mergeSchema", True).parquet(location).schema
    finish_rewrites(spark, location, partition, schema)
    files = data_files(spark, location).cache()
    crowded = files.join(crowded_partitions(files, file_bytes).select("folder"), "folder")
    before = F.sum("length").over(Window.partitionBy("folder").orderBy("uri")) - F.col("length")
    packs = crowded.withColumn("pack", F.floor(before / (2 * file_bytes)))
    folders = sorted(r["folder"] for r in packs.select("folder").distinct().collect())
    if folders:
        rows = spark.read.schema(schema).options(basePath=location, timeZone="UTC").parquet(*(f"{location}/{f}" for f in folders))
        # Spark reports paths as addresses; files of two partitions may share a name.
        address = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        name = lambda path: F.array_join(F.slice(F.split(path, "/"), -2, 2), "/")
        pack = packs.select(name("uri").alias("_file"), F.col("pack").alias("_pack"))
        packed = rows.withColumn("_file", name(address)).join(pack, "_file").repartition(partition, "_pack").drop("_file", "_pack")
        rewrite_partitions(spark, location, partition, schema, packed)
    files.unpersist()
    return len(folders)
