"""Removal of rows loaded twice, also after a stop at every step. All files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.ingest import FeedSpec, ingest
from feedlake.sinks import compact
from feedlake.sinks.doubles import remove_double_loads
from feedlake.sinks.tables import FeedTable
from tests.test_sources_and_ingest import put

UTC = dt.timezone.utc


@pytest.fixture()
def doubled(spark, tmp_path):
    """Two days loaded, the first once more, and everything again by a catch-up that also finds a new file."""
    store = str(tmp_path / "a store")
    put(store, "f/2024/11/01/a.json", '{"n": 1}\n{"n": 1}\n')
    put(store, "f/2024/11/01/_tmp-b.json", '{"n": 1}\n')
    put(store, "f/2024/11/02/a+b%.json", '{"n": 2}\n')
    spec = FeedSpec("f", ("json",), "t.f", str(tmp_path / "t"), schema="n bigint", origins=True)
    load = lambda period, day, **kw: ingest(spark, store, spec, period, load_time=dt.datetime(2024, 11, day, tzinfo=UTC), **kw)
    for period, day in (("2024/11/01", 2), ("2024/11/02", 3), ("2024/11/01", 2), ("2024/11/02", 4)):
        load(period, day)
    put(store, "f/2024/11/03/c.json", '{"n": 3}\n')
    load("2024/11/01", 9, catchup=True)
    return FeedTable(spark, spec.table, spec.location)


def rows(table):
    return sorted((r.timeperiod_loaded_by.day, r.n) for r in table.read().collect())


ONCE = [(2, 1), (2, 1), (2, 1), (3, 2), (9, 3)]


def test_each_file_counts_once(doubled):
    assert len(rows(doubled)) == 13
    assert remove_double_loads(doubled) == 3
    assert rows(doubled) == ONCE
    assert remove_double_loads(doubled) == 0 and rows(doubled) == ONCE


@pytest.mark.parametrize("when", ["before", "after"])
def test_removal_goes_on_after_a_stop(doubled, monkeypatch, when):
    replace = compact._replace_partitions

    def stop(*args):
        if when == "after":
            replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compact, "_replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            remove_double_loads(doubled)
    remove_double_loads(doubled)
    assert rows(doubled) == ONCE


def test_tables_without_origins_are_refused(spark, tmp_path):
    table = FeedTable(spark, "t.g", str(tmp_path / "t"), stamp_column="day")
    assert remove_double_loads(table) == 0
    table.write(spark.range(1).withColumn("day", F.lit("2024-11-01").cast("date")))
    with pytest.raises(ValueError, match="origins"):
        remove_double_loads(table)
