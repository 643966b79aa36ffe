"""Daily loads on schedule, and reloads of only those days for which files landed late.

Each folder day is loaded into its own partition, stamped with that day, so it
can be overwritten on its own. The table lists the files of its loads; a day is
incomplete when the store holds a file for it that no load has read. Reloading
a day gives the same partition however often it runs, so a stopped repair is
simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.ingest import FeedSpec, LoadResult, ingest
from feedlake.sinks.tables import FeedTable
from feedlake.sources.manifest import dated_files, filter_file_type, folder_days, list_files


def load_day(
    spark: SparkSession, store_root: str, spec: FeedSpec, day: str, *, landed_by: dt.datetime | None = None, manifest: DataFrame | None = None
) -> LoadResult:
    """Load one folder day (``yyyy/mm/dd``) into its own partition, replacing what that holds.

    With ``landed_by`` only files that had landed at that time are read.
    """
    files = list_files(spark, store_root, f"{spec.root}/{day}") if manifest is None else manifest
    if landed_by is not None:
        files = files.where(F.col("modification_time") <= F.lit(landed_by))
    stamp = dt.datetime.strptime(day, "%Y/%m/%d").replace(tzinfo=dt.timezone.utc)
    return ingest(spark, store_root, replace(spec, mode="overwrite", stamp_grain="day"), day, load_time=stamp, manifest=files)


def incomplete_days(spark: SparkSession, spec: FeedSpec, manifest: DataFrame) -> list[str]:
    """Folder days of the feed that have a file which the table's loads haven't read, or not in its present state."""
    loaded = FeedTable(spark, spec.table, spec.location, spec.stamp_column).loaded_files().select("path", "modification_time")
    wanted = filter_file_type(dated_files(manifest, spec.root), spec.file_types)
    return folder_days(wanted.join(loaded, ["path", "modification_time"], "left_anti"), spec.root)


def repair_days(spark: SparkSession, store_root: str, spec: FeedSpec, manifest: DataFrame | None = None) -> dict[str, LoadResult]:
    """Reload every incomplete day with all of its files; returns what was done for each day."""
    files = list_files(spark, store_root, spec.root).cache() if manifest is None else manifest
    return {day: load_day(spark, store_root, spec, day, manifest=files) for day in incomplete_days(spark, spec, files)}
