"""Partitioned Parquet tables whose schema grows with their feed.

A table lives at one location:

* ``<location>/<stamp>=<value>/part-*.parquet`` holds the rows, partitioned on
  the load stamp (one partition per load day or hour);
* ``<location>/_load_history/`` holds one row per completed load, with the
  table schema after that load as JSON. The latest row defines the table, so a
  new session re-attaches to existing data instead of creating it again;
* ``<location>/_loaded_files/`` lists the files that each load read, so that a
  listing of the store shows what is still missing.

Writes go through Spark's file commit protocol, so a failed or killed job
leaves no partial files in the table. Overwrite replaces only the stamp
partitions present in the batch (dynamic partition overwrite), and appends
merge new fields into the schema before writing. This gives the table
contents of a table format with schema evolution, but not its atomic
multi-writer commits: one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.sinks.compact import compact_files
from feedlake.sinks.schemas import TypeConflict, ddl_columns, merge_schemas, nullable
from feedlake.stores import open_store

HISTORY_DIR = "_load_history"
FILES_DIR = "_loaded_files"
FILES_SCHEMA = "load_id bigint, path string, modification_time timestamp"
WRITE_MODES = ("append", "overwrite")

HISTORY_SCHEMA = (
    "table_name string, load_id bigint, mode string, n_files bigint, n_rows bigint, "
    "stamp string, seconds double, committed_at timestamp, schema_json string, batch_key string"
)


def path_exists(uri: str) -> bool:
    """True when a file or folder exists at ``uri`` (any filesystem Arrow can open)."""
    from pyarrow import fs

    filesystem, path = open_store(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def _plain_path(uri: str) -> str:
    """A location without a ``file:`` scheme or trailing slash, for comparing catalog locations."""
    plain = re.sub(r"^file:(//)?", "", uri.strip())
    return "/" + plain.strip("/")


def _history_arrow_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("table_name", pa.string()),
            ("load_id", pa.int64()),
            ("mode", pa.string()),
            ("n_files", pa.int64()),
            ("n_rows", pa.int64()),
            ("stamp", pa.string()),
            ("seconds", pa.float64()),
            ("committed_at", pa.timestamp("us", tz="UTC")),
            ("schema_json", pa.string()),
            ("batch_key", pa.string()),
        ]
    )


def _key_mark(batch_key: str | None) -> str:
    """A short mark of a batch key for file names; random without a key."""
    return hashlib.sha256(batch_key.encode()).hexdigest()[:16] if batch_key else uuid.uuid4().hex[:16]


def _write_rows(location: str, name: str, table) -> None:
    """Write an Arrow table as one Parquet file.

    It is written under a hidden name (readers skip names starting with ``_``)
    and then renamed into place, so a reader never sees half a file.
    """
    import pyarrow.parquet as pq

    filesystem, folder = open_store(location)
    filesystem.create_dir(folder, recursive=True)
    pq.write_table(table, f"{folder}/_{name}", filesystem=filesystem)
    filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")


def _write_history_row(location: str, record: "LoadRecord") -> None:
    import pyarrow as pa

    name = f"load-{record.load_id:010d}-{_key_mark(record.batch_key)}.parquet"
    _write_rows(location, name, pa.Table.from_pylist([dict(record.__dict__)], schema=_history_arrow_schema()))


def _history_names(location: str) -> list[str]:
    """Names of the history's files in load order; in-progress files are left out."""
    from pyarrow import fs

    filesystem, folder = open_store(location)
    names = (info.base_name for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)))
    return sorted(n for n in names if n.startswith("load-"))


def _read_history_row(location: str, name: str) -> dict:
    import pyarrow.parquet as pq

    filesystem, folder = open_store(location)
    return pq.read_table(f"{folder}/{name}", filesystem=filesystem).to_pylist()[0]


class SchemaConflictError(ValueError):
    """A batch's column types conflict with the table's; nothing was written."""

    def __init__(self, table: str, conflicts: list[TypeConflict]):
        self.conflicts = conflicts
        detail = ", ".join(f"{c.path}: {c.table_type} -> {c.batch_type}" for c in conflicts)
        super().__init__(f"batch conflicts with table {table}: {detail}")


@dataclass(frozen=True)
class LoadRecord:
    """One row of a table's load history."""

    table_name: str
    load_id: int
    mode: str
    n_files: int
    n_rows: int
    stamp: str | None
    seconds: float
    committed_at: dt.datetime
    schema_json: str
    batch_key: str | None = None


class FeedTable:
    """A load-stamped, schema-evolving Parquet table at an explicit location."""

    def __init__(self, spark: SparkSession, name: str, location: str, stamp_column: str = "timeperiod_loaded_by"):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.stamp_column = stamp_column
        self._latest_row: dict | None = None

    # ----------------------------------------------------------------- history
    @property
    def history_location(self) -> str:
        return f"{self.location}/{HISTORY_DIR}"

    def history(self) -> DataFrame:
        """The load history, one row per completed load (empty if the table was never written)."""
        if not path_exists(self.history_location):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_location)

    def _latest(self) -> dict | None:
        """The newest history row: the only one that a load needs, however long the history is."""
        if self._latest_row is None:
            names = _history_names(self.history_location)
            self._latest_row = _read_history_row(self.history_location, names[-1]) if names else None
        return self._latest_row

    def refresh(self) -> None:
        """Forget the cached history row, so the next call re-reads what other writers committed."""
        self._latest_row = None

    def exists(self) -> bool:
        return self._latest() is not None

    def schema(self) -> StructType | None:
        """The table schema recorded by the latest completed load, or None for a missing table."""
        latest = self._latest()
        return StructType.fromJson(json.loads(latest["schema_json"])) if latest else None

    def has_batch(self, batch_key: str) -> bool:
        """True when a load with this key (for example a stream micro-batch) already completed."""
        ending = f"-{_key_mark(batch_key)}.parquet"
        return any(n.endswith(ending) for n in _history_names(self.history_location))

    # ------------------------------------------------------------------- reads
    def read(self) -> DataFrame:
        """The table's rows with its current schema; rows of older loads read new fields as NULL."""
        schema = self.schema()
        if schema is None:
            raise ValueError(f"table {self.name} does not exist at {self.location}")
        df = self.spark.read.schema(schema).option("basePath", self.location).option("timeZone", "UTC").parquet(self.location)
        return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])

    # ------------------------------------------------------------------ writes
    def plan_schema(self, batch: DataFrame) -> tuple[StructType, list[TypeConflict]]:
        """The schema the table would have after writing ``batch``, and any conflicts."""
        current = self.schema()
        batch_schema = nullable(batch.schema)
        if current is None:
            merged, _ = merge_schemas(StructType([]), batch_schema, self.stamp_column)
            return merged, []
        return merge_schemas(current, batch_schema, self.stamp_column)

    def write(
        self,
        batch: DataFrame,
        mode: str = "append",
        *,
        n_files: int = 0,
        stamp: str | None = None,
        batch_key: str | None = None,
        files: Sequence[tuple[str, dt.datetime]] = (),
    ) -> LoadRecord:
        """Create, append to or overwrite the table with ``batch`` and record the load.

        ``files`` are the paths that the batch was read from, with their
        modification times; :meth:`loaded_files` lists them afterwards.

        A missing table is created whatever the mode. ``append`` adds the batch's
        rows (a rerun adds them again); ``overwrite`` replaces only the stamp
        partitions present in the batch, so an empty batch changes nothing.
        A batch with a ``batch_key`` is appended once: repeated after a stop at
        any point, it leaves the same rows. Conflicting types raise
        :class:`SchemaConflictError` before anything is written, unless the
        column fits the table's type without loss (as one holding only nulls).
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
        if self.stamp_column not in batch.columns:
            raise ValueError(f"batch has no stamp column {self.stamp_column!r}")
        started = time.monotonic()
        merged, conflicts = self.plan_schema(batch)
        if conflicts:
            batch = self._with_table_types(batch, conflicts)
            merged, _ = self.plan_schema(batch)
        observed = Observation(f"load-{self.name}-{time.time_ns()}")
        aligned = batch.to(merged)
        counted = aligned.observe(observed, F.count(F.lit(1)).alias("n_rows"))
        if batch_key and mode == "append":
            fresh = self._append_once(counted, _key_mark(batch_key))
            n_rows = int(observed.get.get("n_rows", 0)) if fresh else aligned.count()
        else:
            writer = self._writer(counted).mode(mode)
            if mode == "overwrite":
                # Also without a history row: an earlier run may have stopped just before writing it.
                writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.save(self.location)
            n_rows = int(observed.get.get("n_rows", 0))
        if files:
            self._record_files(files)
        return self._record(mode, n_files, n_rows, stamp, time.monotonic() - started, merged, batch_key)

    def _writer(self, df: DataFrame):
        # Stamps in folder names are UTC, whatever the session's time zone.
        return df.write.format("parquet").partitionBy(self.stamp_column).option("timeZone", "UTC")

    def _append_once(self, df: DataFrame, mark: str) -> bool:
        """Write the rows aside, then move the files into the table under names that carry the batch's mark.

        Once written aside, a batch is complete, and a repeated run only moves
        what is still there. Returns whether this run wrote the rows.
        """
        from pyarrow import fs

        aside = f"{self.location}/_batches/{mark}"
        fresh = not path_exists(f"{aside}/_SUCCESS")
        if fresh:
            self._writer(df).mode("overwrite").save(aside)
        filesystem, source = open_store(aside)
        _, target = open_store(self.location)
        for info in filesystem.get_file_info(fs.FileSelector(source, recursive=True)):
            if info.type == fs.FileType.File and info.extension == "parquet":
                folder = f"{target}/{info.path[len(source) + 1 :].rpartition('/')[0]}"
                filesystem.create_dir(folder, recursive=True)
                filesystem.move(info.path, f"{folder}/{mark}-{info.base_name}")
        return fresh

    def compact(self) -> int:
        """Merge small data files (see :mod:`feedlake.sinks.compact`); returns the number of partitions rewritten."""
        return compact_files(self.spark, self.location, self.stamp_column, self.schema())

    def _with_table_types(self, batch: DataFrame, conflicts: list[TypeConflict]) -> DataFrame:
        """Give conflicting columns the table's types if no value changes by it; else refuse the batch.

        A column without any value, or with empty arrays only, is read as text;
        it says nothing against the table's type.
        """
        schema = self.schema()
        same = F.lit(True)
        plain = lambda name, col: F.to_json(F.parse_json(F.to_json(F.struct(col.alias(name)))))
        for field in schema.fields:
            if field.name not in batch.columns:
                continue
            if not merge_schemas(StructType([field]), StructType([batch.schema[field.name]]))[1]:
                continue
            own = F.col(f"`{field.name}`")
            read = F.from_json(F.to_json(F.struct(own.alias(field.name))), StructType([field]))[field.name]
            same &= plain(field.name, read).eqNullSafe(plain(field.name, own))
            batch = batch.withColumn(f"_typed_{field.name}", read)
        if not batch.where(~same).isEmpty():
            raise SchemaConflictError(self.name, conflicts)
        typed = {c.removeprefix("_typed_"): c for c in batch.columns if c.startswith("_typed_")}
        return batch.select(*(F.col(f"`{typed.get(c, c)}`").alias(c) for c in batch.columns if c not in typed.values()))

    def _next_load(self) -> int:
        latest = self._latest()
        return latest["load_id"] + 1 if latest else 1

    def new_load_name(self) -> str:
        """A name for the next load that sorts after all earlier ones, also after a load that stopped unrecorded."""
        return f"{self._next_load():010d}-{time.time_ns():020d}"

    def _record_files(self, files: Sequence[tuple[str, dt.datetime]]) -> None:
        """List a load's files before its history row; without that row, they don't count."""
        import pyarrow as pa

        load_id = self._next_load()
        times = pa.array([t for _, t in files], pa.timestamp("us", tz="UTC"))
        rows = pa.table({"load_id": pa.array([load_id] * len(files), pa.int64()), "path": pa.array([p for p, _ in files]), "modification_time": times})
        _write_rows(f"{self.location}/{FILES_DIR}", f"load-{load_id:010d}.parquet", rows)

    def loaded_files(self) -> DataFrame:
        """The files whose rows the table holds: ``load_id, path, modification_time, stamp``.

        An overwriting load replaces what earlier loads of its stamp brought.
        """
        history = self.history().select("load_id", "mode", "stamp")
        if not path_exists(f"{self.location}/{FILES_DIR}"):
            return self.spark.createDataFrame([], f"{FILES_SCHEMA}, stamp string")
        files = self.spark.read.schema(FILES_SCHEMA).parquet(f"{self.location}/{FILES_DIR}")
        replaced = history.where("mode = 'overwrite'").groupBy("stamp").agg(F.max("load_id").alias("since"))
        valid = history.join(replaced, "stamp", "left").where(F.col("load_id") >= F.coalesce("since", F.lit(0)))
        return files.join(valid.select("load_id", "stamp"), "load_id")

    def _record(self, mode, n_files, n_rows, stamp, seconds, schema, batch_key) -> LoadRecord:
        record = LoadRecord(
            table_name=self.name,
            load_id=self._next_load(),
            mode=mode,
            n_files=n_files,
            n_rows=n_rows,
            stamp=stamp,
            seconds=max(seconds, 1e-6),
            committed_at=dt.datetime.now(dt.timezone.utc),
            schema_json=schema.json(),
            batch_key=batch_key,
        )
        _write_history_row(self.history_location, record)
        self.refresh()
        return record

    # ----------------------------------------------------------------- catalog
    def register(self) -> None:
        """Expose the table under its name in the session catalog, as an external table.

        The catalog entry is re-created with the current schema, so queries by
        name see new columns, and partitions are recovered from the location.
        """
        schema = self.schema()
        if schema is None:
            return
        parts = self.name.split(".")
        if len(parts) > 1:
            db = ".".join(f"`{p}`" for p in parts[:-1])
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.location}/_catalog'")
        quoted = ".".join(f"`{p}`" for p in parts)
        if self.spark.catalog.tableExists(self.name):
            self._check_own_entry(quoted)
            # Only the catalog entry of this external table goes; its files stay.
            self.spark.sql(f"DROP TABLE {quoted}")
        self.spark.sql(
            f"CREATE TABLE {quoted} ({ddl_columns(schema)}) USING parquet "
            f"PARTITIONED BY (`{self.stamp_column}`) LOCATION '{self.location}'"
        )
        self.spark.catalog.recoverPartitions(self.name)

    def _check_own_entry(self, quoted: str) -> None:
        """Refuse to replace a catalog entry that is not an external table at this location."""
        info = {r["col_name"].strip(): (r["data_type"] or "").strip() for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").collect()}
        kind = info.get("Type", "").upper()
        where, mine = _plain_path(info.get("Location", "")), _plain_path(self.location)
        if kind != "EXTERNAL" or where != mine:
            raise ValueError(f"catalog table {self.name} is a {kind or 'unknown'} table at {where!r}, not this table at {mine!r}")


def latest_load(history: DataFrame, names: DataFrame | None = None, *, key: str = "table_name",
                order: tuple[str, ...] = ("committed_at", "load_id"), keep: tuple[str, ...] = ("load_id", "committed_at")) -> DataFrame:
    """The most recent load (or snapshot) of each table: greatest ``order`` wins.

    With ``names`` (a DataFrame of table names), every listed name gets a row,
    with NULLs when it has no loads.
    """
    best = history.groupBy(key).agg(F.max(F.struct(*order, *[c for c in keep if c not in order])).alias("_best"))
    best = best.select(key, *[F.col("_best")[c].alias(c) for c in keep])
    if names is None:
        return best
    return names.select(key).distinct().join(best, key, "left")


def schema_versions(history: DataFrame) -> DataFrame:
    """Every schema a table has had: the load that introduced it, its column count and the columns it added.

    A new version starts at each load whose recorded schema differs from the
    previous load's (new columns, new nested fields or a widened type).
    """
    from pyspark.sql.window import Window

    names = F.from_json("schema_json", "struct<fields:array<struct<name:string>>>")["fields"]["name"]
    w = Window.partitionBy("table_name").orderBy("load_id")
    h = history.select("table_name", "load_id", "committed_at", "schema_json", names.alias("columns"))
    h = h.withColumn("_prev", F.lag("schema_json").over(w)).withColumn("_prev_cols", F.lag("columns").over(w))
    changed = h.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("schema_json")))
    return changed.select(
        "table_name",
        "load_id",
        "committed_at",
        F.size("columns").cast("long").alias("n_columns"),
        F.array_except("columns", F.coalesce("_prev_cols", F.array().cast("array<string>"))).alias("added_columns"),
    )
