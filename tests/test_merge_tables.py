"""Merge tables: split files, new fields, and folding the pieces. All records are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedlake.operators.versions import BEST, current_versions, version_partials
from feedlake.sinks.merged import MergeTable, SplitSourceError


def records(spark, rows, fields="id string, path string, v bigint"):
    return spark.createDataFrame(rows, fields)


def partials(df, payload=()):
    return version_partials(df, "id", ["v"], list(payload), source="path")


def state(table):
    return sorted((r.id, r[BEST].v, r.n_rows) for r in current_versions(table.read(), "id").collect())


ROWS = [("a", "f1", 1), ("a", "f1", 1), ("a", "f2", 3), ("b", "f2", None), ("a", "f3", 2), ("c", "f3", 5)]
MERGED = [("a", 3, 4), ("b", None, 1), ("c", 5, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_whole_files_in_any_pieces_and_order_give_the_same_state(spark, tmp_path, seed):
    rng, table = random.Random(seed), MergeTable(spark, str(tmp_path), ["id", "path"])
    pieces = [["f1"], ["f2", "f3"], ["f1", "f3"], ["f2"]]
    rng.shuffle(pieces)
    for i, files in enumerate(pieces):
        table.merge(partials(records(spark, [r for r in ROWS if r[1] in files])), str(files))
        if i == seed:
            table.fold()
    assert state(table) == MERGED


def test_a_piece_that_splits_a_file_is_refused(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id", "path"])
    table.merge(partials(records(spark, ROWS[:3])), "first")
    before = state(table)
    with pytest.raises(SplitSourceError, match="f2"):
        table.merge(partials(records(spark, ROWS[3:])), "second")
    assert state(table) == before
    # The same piece, now complete, replaces what it held; after that the table stays the same when folded.
    table.merge(partials(records(spark, ROWS[:4])), "first")
    table.merge(partials(records(spark, ROWS[4:])), "second")
    assert state(table) == MERGED
    table.fold()
    with pytest.raises(SplitSourceError, match="f2"):
        table.merge(partials(records(spark, ROWS[3:4])), "third")
    assert state(table) == MERGED


def test_fields_of_later_pieces_are_null_in_earlier_ones(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id", "path"])
    old = records(spark, [("a", "f1", 1), ("b", "f1", 9)]).withColumn("more", F.struct(F.lit("x").alias("x")))
    new = records(spark, [("a", "f2", 2), ("b", "f2", 3)]).withColumn("more", F.struct(F.lit("x").alias("x"), F.lit("y").alias("y")))
    table.merge(partials(old, ["more"]), "old")
    table.merge(partials(new, ["more"]), "new")
    for _ in range(2):
        rows = current_versions(table.read(), "id").collect()
        assert sorted((r.id, r[BEST].more.y) for r in rows) == [("a", "y"), ("b", None)]
        table.fold()


def test_folding_can_stop(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), ["id", "path"])
    table.merge(partials(records(spark, ROWS)), "all")
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith("generation=1/piece=base"):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.fold()
    assert state(table) == MERGED
    table.fold()
    assert state(table) == MERGED and (tmp_path / "generation=1" / "piece=base" / "_SUCCESS").exists()
