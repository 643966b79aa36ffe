"""File manifests: listing a store and selecting the files of a load.

A manifest is a DataFrame with one row per file: ``path`` (relative to the
store root, so its first segment is the feed root), ``uri`` (absolute, for
reading), ``length`` and ``modification_time``. Selection is a set of
predicates over ``path`` that compare whole path segments, so period
``2024/11/2`` never matches ``2024/11/20`` and root ``feed`` never matches
``feed_v2``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.folders import folder_period, path_folder, path_root
from feedlake.stores import open_store

MANIFEST_SCHEMA = "path string, uri string, length bigint, modification_time timestamp"

_PERIOD_ANY = re.compile(r"^[0-9]+(/[0-9]+){0,3}$")
_PERIOD_CATCHUP = re.compile(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}(/[0-9]{2})?$")


def _join(base: str, rel: str) -> str:
    return base.rstrip("/") + "/" + rel.lstrip("/")


def _list_tree(batches: Iterator[pd.DataFrame], store_root: str) -> Iterator[pd.DataFrame]:
    """List every file below each seed folder (runs inside a task)."""
    from pyarrow import fs

    filesystem, base = open_store(store_root)
    base = base.rstrip("/")
    for batch in batches:
        rows = []
        for rel in batch["rel"]:
            selector = fs.FileSelector(_join(base, rel), recursive=True, allow_not_found=True)
            for info in filesystem.get_file_info(selector):
                if info.type == fs.FileType.File:
                    rel_path = info.path[len(base) + 1 :]
                    rows.append((rel_path, _join(store_root, rel_path), info.size, info.mtime))
        out = pd.DataFrame(rows, columns=["path", "uri", "length", "modification_time"])
        out["modification_time"] = pd.to_datetime(out["modification_time"], utc=True)
        yield out


def _ends_before(folder: str, root: str, since: str) -> bool:
    """Whether a date folder (or its year or month) of ``root`` holds only periods before ``since``."""
    parts = folder[len(root) :].strip("/").split("/")
    return all(p.isdigit() for p in parts) and parts < since.split("/")[: len(parts)]


def list_files(spark: SparkSession, store_root: str, root: str | None = None, since: str | None = None) -> DataFrame:
    """List every file under ``store_root/root`` at any depth, as a manifest.

    ``root`` may be a feed's folder or one period of it (``feed/2024/11/23``).
    With ``since`` (``yyyy/mm/dd`` or ``yyyy/mm/dd/hh``) years and months that
    end before it aren't listed, nor are earlier days met on the way.

    Empty files and names starting with ``_`` or ``.`` are included. Folder
    levels are expanded on the driver (metadata only) until there are enough
    folders to keep every task busy, or four levels deep; each remaining
    folder is then listed recursively by a Spark task, so a store with many
    date folders is listed in parallel.
    """
    from pyarrow import fs

    filesystem, base = open_store(store_root)
    base = base.rstrip("/")
    start = root.strip("/") if root else ""
    files, seeds, frontier = [], [], [start]
    wanted = 4 * spark.sparkContext.defaultParallelism
    for depth in range(4):
        if depth >= 2 and len(frontier) >= wanted:
            break
        next_frontier = []
        for rel in frontier:
            selector = fs.FileSelector(_join(base, rel) if rel else base, allow_not_found=True)
            for info in filesystem.get_file_info(selector):
                child = info.path[len(base) + 1 :]
                if info.type == fs.FileType.File:
                    files.append((child, _join(store_root, child), info.size, info.mtime))
                elif info.type == fs.FileType.Directory and not (since and _ends_before(child, start, since)):
                    next_frontier.append(child)
        frontier = next_frontier
    seeds = frontier
    listed = pd.DataFrame(files, columns=["path", "uri", "length", "modification_time"])
    listed["modification_time"] = pd.to_datetime(listed["modification_time"], utc=True)
    top = spark.createDataFrame(listed, MANIFEST_SCHEMA) if files else spark.createDataFrame([], MANIFEST_SCHEMA)
    if not seeds:
        return top
    seed_df = spark.createDataFrame([(s,) for s in seeds], "rel string")
    seed_df = seed_df.repartition(min(len(seeds), spark.sparkContext.defaultParallelism))
    deep = seed_df.mapInPandas(lambda it: _list_tree(it, store_root), MANIFEST_SCHEMA)
    return top.unionByName(deep)


def check_period(period: str, catchup: bool) -> None:
    """Refuse a malformed period: catch-up needs ``yyyy/mm/dd[/hh]``, a single load 1-4 numeric segments."""
    if catchup:
        if not _PERIOD_CATCHUP.fullmatch(period or ""):
            raise ValueError(f"catch-up start must be yyyy/mm/dd or yyyy/mm/dd/hh, got {period!r}")
        parse_period_start(period)
    elif not _PERIOD_ANY.fullmatch(period or ""):
        raise ValueError(f"period must be 1 to 4 numeric segments, got {period!r}")


def parse_period_start(period: str) -> dt.datetime:
    """The instant a ``yyyy/mm/dd`` or ``yyyy/mm/dd/hh`` start names (a day counts as hour 00)."""
    parts = period.split("/")
    if len(parts) not in (3, 4):
        raise ValueError(f"start must have 3 or 4 segments, got {period!r}")
    fmt = "%Y/%m/%d/%H" if len(parts) == 4 else "%Y/%m/%d"
    return dt.datetime.strptime(period, fmt)


def select_root(files: DataFrame, root: str) -> DataFrame:
    """Files whose first path segment is exactly ``root``."""
    return files.where(path_root("path") == F.lit(root))


def select_period(files: DataFrame, root: str, period: str) -> DataFrame:
    """Files of one period under ``root``: a year, month, day (with its hour folders) or hour.

    Segments are compared whole, as text, and a file name must follow them.
    """
    check_period(period, catchup=False)
    prefix = f"{root}/{period.strip('/')}/"
    p = F.col("path")
    return files.where(p.startswith(prefix) & (F.length(p) > len(prefix)))


def dated_files(files: DataFrame, root: str) -> DataFrame:
    """Files of ``root`` sitting directly in a real date folder, with ``folder`` and ``period``."""
    return (
        select_root(files, root)
        .withColumn("period", folder_period("path"))
        .where(F.col("period").isNotNull())
        .withColumn("folder", path_folder("path"))
    )


def select_catchup(files: DataFrame, root: str, start: str) -> DataFrame:
    """Files of ``root`` in date folders at or after ``start`` (a day counts as hour 00).

    Folders that are not real dates (``misc``, ``2024/13/40``) are skipped.
    """
    check_period(start, catchup=True)
    lower = parse_period_start(start).strftime("%Y-%m-%d %H:%M:%S")
    return dated_files(files, root).where(F.col("period") >= F.lit(lower).cast("timestamp_ntz"))


def catchup_folders(files: DataFrame, root: str, start: str) -> DataFrame:
    """The date folders a catch-up from ``start`` reads: folder, period, n_files."""
    return (
        select_catchup(files, root, start)
        .groupBy("folder", "period")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def folder_days(files: DataFrame, root: str) -> list[str]:
    """The days (``yyyy/mm/dd``) for which ``root`` has files in real date folders, ascending."""
    days = dated_files(files, root).select(F.date_format("period", "yyyy/MM/dd").alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def filter_file_type(files: DataFrame, file_types: str | Sequence[str]) -> DataFrame:
    """Files whose name ends with ``.`` plus one of ``file_types``, case counting.

    ``json`` keeps neither ``x.json.gz`` nor ``x.geojson``.
    """
    if isinstance(file_types, str):
        file_types = [file_types]
    cond = F.lit(False)
    for t in file_types:
        cond = cond | F.col("path").endswith("." + t)
    return files.where(cond)
