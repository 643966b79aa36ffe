"""Remove the rows that repeated loads of the same file have appended to a table.

Reruns and overlapping catch-ups read files again. In a table that keeps each
row's file and load (``FeedSpec.origins``), the rows of a file's first load stay
and those of its later loads go. Lines repeated within a file, and equal lines of
different files, are all kept. Only partitions with surplus rows are rewritten,
through a complete copy of what stays, so a stopped run is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sinks.compact import finish_rewrites, rewrite_partitions
from feedlake.sinks.tables import FeedTable

#: Columns with the file that a row was read from and the load that brought it; loads sort in their order.
FILE_COLUMN = "source_file"
LOAD_COLUMN = "source_load"


def first_loads(rows: DataFrame) -> DataFrame:
    """The load that first brought each file: ``source_file, first_load``."""
    return rows.where(F.col(FILE_COLUMN).isNotNull()).groupBy(FILE_COLUMN).agg(F.min(LOAD_COLUMN).alias("first_load"))


def remove_double_loads(table: FeedTable) -> int:
    """Keep only the rows of each file's first load; returns the number of partitions rewritten.

    Rows without a known file stay. Nothing else may write to the table meanwhile.
    """
    spark, location, schema = table.spark, table.location, table.schema()
    if schema is None:
        return 0
    missing = {FILE_COLUMN, LOAD_COLUMN} - set(schema.fieldNames())
    if missing:
        raise ValueError(f"table {table.name} does not keep {sorted(missing)}; load it with origins")
    finish_rewrites(spark, location, table.stamp_column, schema)
    stored = spark.read.schema(schema).options(basePath=location, timeZone="UTC").parquet(location)
    # Spark reports paths as addresses; the last folder names the partition.
    address = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    folder = F.element_at(F.split(address, "/"), -2)
    first = first_loads(stored)
    loads = stored.groupBy(folder.alias("folder"), FILE_COLUMN, LOAD_COLUMN).agg(F.count(F.lit(1)).alias("n")).join(first, FILE_COLUMN, "left")
    surplus = F.coalesce(F.col(LOAD_COLUMN) != F.col("first_load"), F.lit(False))
    found = loads.groupBy("folder").agg(F.bool_or(surplus).alias("some"), F.bool_and(surplus).alias("all")).where("some").collect()
    mixed = [f"{location}/{r['folder']}" for r in found if not r["all"]]
    if mixed:
        rows = spark.read.schema(schema).options(basePath=location, timeZone="UTC").parquet(*mixed)
        kept = rows.join(first, FILE_COLUMN, "left").where(~surplus).select(*(F.col(f"`{c}`") for c in schema.fieldNames()))
        rewrite_partitions(spark, location, table.stamp_column, schema, kept)
    # Last, so that a stop before leaves these partitions to be found again.
    nothing = spark.createDataFrame([], schema).drop(table.stamp_column)
    for r in found:
        if r["all"]:
            nothing.write.mode("overwrite").parquet(f"{location}/{r['folder']}")
    return len(found)
