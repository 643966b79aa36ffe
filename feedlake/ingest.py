"""The load job: select a feed's files, read, stamp, apply its rule, write, record.

``ingest`` runs one load for one period or as a catch-up from a start period.
Arguments are checked before anything is listed, read or written. A load with
no matching files returns a ``skipped`` result and leaves the table alone.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.folders import path_folder
from feedlake.functions.times import STAMP_GRAINS, stamp_column, stamp_value
from feedlake.operators.rules import apply_feed_rule
from feedlake.sinks.doubles import FILE_COLUMN, LOAD_COLUMN
from feedlake.sinks.schemas import merge_schemas
from feedlake.sinks.tables import WRITE_MODES, FeedTable
from feedlake.sources.declared import common_schema
from feedlake.sources.manifest import filter_file_type, list_files, select_catchup, select_period
from feedlake.sources.readers import FORMATS, read_files, source_file

_PERIOD_ANY = re.compile(r"[0-9]+(/[0-9]+){0,3}")
_PERIOD_CATCHUP = re.compile(r"[0-9]{4}/[0-9]{2}/[0-9]{2}(/[0-9]{2})?")


@dataclass(frozen=True)
class FeedSpec:
    """Everything a load of one feed needs besides the period.

    ``root`` is the feed's folder under the store root; ``file_types`` are the
    suffixes read together in one load (for example ``("json", "json.gz")``);
    ``rule`` names an entry of the feed-rule registry. ``schema`` (a DDL
    string) declares the record schema, which saves the inference pass over all
    selected files and pins every batch to the same columns and types.
    ``types`` declares the types of some columns only, where a batch has them.
    ``origins`` keeps each row's file and load, by which double loads can be removed.
    Without ``line_breaks`` inside CSV fields, large files are split over tasks.
    """

    root: str
    file_types: tuple[str, ...]
    table: str
    location: str
    stamp_column: str = "timeperiod_loaded_by"
    stamp_grain: str = "day"
    mode: str = "append"
    row_tag: str | None = None
    multiline: bool = False
    rule: str | None = None
    drop_damaged: bool = False
    schema: StructType | str | None = None
    types: str | None = None
    repeated: tuple[str, ...] = ()
    line_breaks: bool = True
    origins: bool = False


@dataclass(frozen=True)
class LoadResult:
    """What a load did: ``created``, ``appended``, ``overwritten`` or ``skipped``."""

    table: str
    status: str
    n_files: int
    n_rows: int
    load_id: int | None = None
    files: tuple[str, ...] = field(default=(), repr=False)


def argument_problem(
    file_types: tuple[str, ...] | str,
    row_tag: str | None,
    stamp_grain: str,
    mode: str,
    period: str,
    catchup: bool,
) -> str | None:
    """The first reason to refuse a load's arguments, or None when they are acceptable.

    Reasons, in order: ``bad_type``, ``missing_row_tag``, ``bad_grain``,
    ``bad_mode``, ``bad_period``.
    """
    types = (file_types,) if isinstance(file_types, str) else tuple(file_types)
    bases = []
    for t in types:
        base = t[:-3] if isinstance(t, str) and t.endswith(".gz") else t
        if base not in FORMATS:
            return "bad_type"
        bases.append(base)
    if not types:
        return "bad_type"
    if "xml" in bases and not row_tag:
        return "missing_row_tag"
    if stamp_grain not in STAMP_GRAINS:
        return "bad_grain"
    if mode not in WRITE_MODES:
        return "bad_mode"
    pattern = _PERIOD_CATCHUP if catchup else _PERIOD_ANY
    if not isinstance(period, str) or not pattern.fullmatch(period):
        return "bad_period"
    if catchup:
        try:
            dt.datetime.strptime(period, "%Y/%m/%d/%H" if period.count("/") == 3 else "%Y/%m/%d")
        except ValueError:
            return "bad_period"
    return None


def validate(spec: FeedSpec, period: str, catchup: bool) -> None:
    """Raise ``ValueError`` naming the problem when the load's arguments are unacceptable."""
    problem = argument_problem(spec.file_types, spec.row_tag, spec.stamp_grain, spec.mode, period, catchup)
    if problem:
        raise ValueError(f"refused load of {spec.root} for {period!r}: {problem}")


def select_files(manifest: DataFrame, spec: FeedSpec, period: str, catchup: bool) -> DataFrame:
    """The manifest rows a load reads: the period (or everything from it on), of the spec's types, each path once."""
    chosen = select_catchup(manifest, spec.root, period) if catchup else select_period(manifest, spec.root, period)
    return filter_file_type(chosen, spec.file_types).select("path", "uri", "modification_time").distinct()


def read_records(spark: SparkSession, spec: FeedSpec, uris: list[str], drop_empty: bool = False) -> DataFrame:
    """The records of the files as the feed's specification reads them."""
    base_types = {t[:-3] if t.endswith(".gz") else t for t in spec.file_types}
    if len(base_types) != 1:
        raise ValueError(f"one load reads one format, got {sorted(base_types)}")
    return read_files(
        spark,
        uris,
        spec.file_types[0],
        row_tag=spec.row_tag,
        multiline=spec.multiline,
        schema=spec.schema,
        types=spec.types,
        drop_damaged=spec.drop_damaged,
        repeated=spec.repeated,
        line_breaks=spec.line_breaks,
        drop_empty=drop_empty,
    )


def schema_of_all(spark: SparkSession, spec: FeedSpec, groups: Iterable[list[str]]) -> StructType:
    """The schema that one read of all groups of files would infer; each group is looked at on its own."""
    xml, filled, every = spec.file_types[0].startswith("xml"), [], []
    for uris in groups:
        every.append(read_records(spark, spec, uris).schema)
        # JSON fields without any value in a group say nothing about their type.
        filled.append(every[-1] if xml else read_records(spark, spec, uris, drop_empty=True).schema)
    return common_schema([merge_schemas(common_schema(filled, xml), common_schema(every, xml))[0]])


def build_batch(spark: SparkSession, spec: FeedSpec, uris: list[str], load_time: dt.datetime) -> DataFrame:
    """Read the files, stamp the batch with the load time and apply the feed's rule."""
    df = read_records(spark, spec, uris)
    if spec.origins:
        df = df.withColumn(FILE_COLUMN, source_file())
    df = df.withColumn(spec.stamp_column, stamp_column(load_time, spec.stamp_grain))
    return apply_feed_rule(df, spec.rule, spec.stamp_column)


def _folder_chunks(chosen: DataFrame, max_files: int) -> list[list[str]]:
    """Consecutive folders grouped so each group holds at most ``max_files`` files (a bigger folder stands alone).

    Only one row per folder reaches the driver.
    """
    counts = chosen.groupBy(path_folder("path").alias("folder")).agg(F.count(F.lit(1)).alias("n")).orderBy("folder").collect()
    chunks, current, size = [], [], 0
    for row in counts:
        if current and size + row["n"] > max_files:
            chunks.append(current)
            current, size = [], 0
        current.append(row["folder"])
        size += row["n"]
    if current:
        chunks.append(current)
    return chunks


def ingest(
    spark: SparkSession,
    store_root: str,
    spec: FeedSpec,
    period: str,
    *,
    catchup: bool = False,
    load_time: dt.datetime | None = None,
    manifest: DataFrame | None = None,
    register: bool = False,
    max_files_per_load: int | None = None,
) -> LoadResult:
    """Run one load of ``spec`` for ``period`` (or as a catch-up from it).

    ``load_time`` defaults to now (UTC); passing the period's own time makes
    overwrite loads idempotent. ``manifest`` may be supplied to avoid listing
    the store again. Returns what was done; the table is only touched when
    files were selected.

    With ``max_files_per_load`` a large selection is loaded as several
    consecutive loads of whole folders, in folder order, each holding at most
    that many files (a larger folder is loaded alone): the first with the
    spec's mode, the rest appended. The driver then holds one folder count per
    folder and one chunk of paths at a time. Each chunk is its own commit and
    history row. Unless the spec declares a schema, one is found for all chunks
    before the first write, so the table is the same as after one load.
    """
    validate(spec, period, catchup)
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    if manifest is None:
        if catchup:
            manifest = list_files(spark, store_root, spec.root, since=period)
        else:
            manifest = list_files(spark, store_root, f"{spec.root}/{period}")
    chosen = select_files(manifest, spec, period, catchup)
    if max_files_per_load:
        groups = [chosen.where(path_folder("path").isin(folders)) for folders in _folder_chunks(chosen, max_files_per_load)]
    else:
        groups = [chosen]
    # The selected paths go to the file reader, which needs them on the driver.
    paths = lambda group: sorted(r["uri"] for r in group.select("uri").collect())
    if len(groups) > 1 and spec.schema is None:
        spec = replace(spec, schema=schema_of_all(spark, spec, map(paths, groups)))
    table = FeedTable(spark, spec.table, spec.location, spec.stamp_column)
    existed = table.exists()
    stamp = str(stamp_value(load_time.astimezone(dt.timezone.utc) if load_time.tzinfo else load_time, spec.stamp_grain))
    n_files = n_rows = 0
    load_id = None
    files: list[str] = []
    for i, group in enumerate(groups):
        chosen_files = group.collect()
        uris = sorted(r["uri"] for r in chosen_files)
        if not uris:
            continue
        batch = build_batch(spark, spec, uris, load_time)
        if spec.origins:
            batch = batch.withColumn(LOAD_COLUMN, F.lit(table.new_load_name()))
        mode = spec.mode if i == 0 else "append"
        record = table.write(batch, mode, n_files=len(uris), stamp=stamp, files=[(r["path"], r["modification_time"]) for r in chosen_files])
        n_files, n_rows, load_id = n_files + len(uris), n_rows + record.n_rows, record.load_id
        files += uris
    if not n_files:
        return LoadResult(spec.table, "skipped", 0, 0)
    if register:
        table.register()
    status = "created" if not existed else ("overwritten" if spec.mode == "overwrite" else "appended")
    return LoadResult(spec.table, status, n_files, n_rows, load_id, tuple(files))


ARGUMENT_COLUMNS = ("case_id", "file_types", "row_tag", "stamp_grain", "mode", "period", "catchup")


def argument_report(cases: DataFrame) -> DataFrame:
    """Check many argument sets at once: ``case_id, accepted, reason``.

    ``cases`` has the columns of :data:`ARGUMENT_COLUMNS` (``file_types`` an
    array of text). The same checks :func:`ingest` runs before listing any
    file are applied to each row, in Arrow batches.
    """

    def check(batches):
        import pandas as pd

        for b in batches:
            reasons = [
                argument_problem(tuple(t) if t is not None else (), tag, grain, mode, period, bool(cu))
                for t, tag, grain, mode, period, cu in zip(
                    b["file_types"], b["row_tag"], b["stamp_grain"], b["mode"], b["period"], b["catchup"]
                )
            ]
            yield pd.DataFrame({"case_id": b["case_id"], "accepted": [r is None for r in reasons], "reason": reasons})

    return cases.select(*ARGUMENT_COLUMNS).mapInPandas(check, "case_id string, accepted boolean, reason string")
