"""Repair of late days and compaction, stopped at every step and run again. All files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.ingest import FeedSpec
from feedlake.repair import incomplete_days, load_day, repair_days
from feedlake.sinks import compact, tables
from feedlake.sinks.tables import FeedTable
from feedlake.sources.manifest import list_files
from tests.conftest import bag
from tests.test_sources_and_ingest import put

UTC = dt.timezone.utc


def content(df):
    return bag([r.asDict(recursive=True) for r in df.collect()], sorted(df.columns))


@pytest.fixture()
def late_store(tmp_path):
    """Three days; the second has a file that landed two days later, the third only such a file."""
    store = str(tmp_path / "store")
    at = lambda day, hour: dt.datetime(2024, 11, day, hour, tzinfo=UTC).timestamp()
    put(store, "f/2024/11/01/a.json", '{"n": 1}\n{"n": 1}\n', at(1, 9))
    put(store, "f/2024/11/02/05/b.json", '{"n": 2}\n', at(2, 6))
    put(store, "f/2024/11/02/_tmp-c.json", '{"n": 3}\nbroken\n', at(4, 6))
    put(store, "f/2024/11/03/d.json", '{"n": 4}\n', at(6, 6))
    put(store, "f/misc/e.json", '{"n": 5}\n', at(6, 6))
    return store


def loaded_on_schedule(spark, store, location):
    spec = FeedSpec("f", ("json",), "t.f", location, schema="n bigint, _corrupt_record string")
    for day in (1, 2, 3):
        load_day(spark, store, spec, f"2024/11/0{day}", landed_by=dt.datetime(2024, 11, day + 1, 6, tzinfo=UTC))
    return spec


def test_only_late_days_are_reloaded(spark, late_store, tmp_path):
    spec = loaded_on_schedule(spark, late_store, str(tmp_path / "t"))
    table = lambda: FeedTable(spark, spec.table, spec.location)
    assert table().read().count() == 3
    done = repair_days(spark, late_store, spec)
    assert {day: r.n_rows for day, r in done.items()} == {"2024/11/02": 3, "2024/11/03": 1}
    whole = content(table().read())
    assert sorted(r.n or 0 for r in table().read().collect()) == [0, 1, 1, 2, 3, 4]
    assert repair_days(spark, late_store, spec) == {} and content(table().read()) == whole
    # A file that changes after its load makes its day incomplete again.
    put(late_store, "f/2024/11/01/a.json", '{"n": 9}\n')
    assert incomplete_days(spark, spec, list_files(spark, late_store, "f")) == ["2024/11/01"]


@pytest.mark.parametrize("stop_at", ["_record_files", "_record"])
def test_repair_goes_on_after_a_stop(spark, late_store, tmp_path, monkeypatch, stop_at):
    spec = loaded_on_schedule(spark, late_store, str(tmp_path / "t"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(tables.FeedTable, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            repair_days(spark, late_store, spec)
    assert set(repair_days(spark, late_store, spec)) == {"2024/11/02", "2024/11/03"}
    assert sorted(r.n or 0 for r in FeedTable(spark, spec.table, spec.location).read().collect()) == [0, 1, 1, 2, 3, 4]
    assert repair_days(spark, late_store, spec) == {}


def many_files(spark, location):
    """Two crowded days, repeated rows among them, and one day with a single file."""
    rows = spark.range(400).select((F.col("id") % 7).alias("n"), F.lit("é").alias("s"), F.expr("timestamp'2024-11-01 10:00:00' + make_interval(0,0,0,int(id % 2))").alias("at"))
    rows.repartition(6).write.partitionBy("at").parquet(location)
    rows.where("n = 1").coalesce(1).withColumn("at", F.expr("timestamp'2024-12-01 00:00:00'")).write.mode("append").partitionBy("at").parquet(location)


def test_compaction_keeps_rows_and_is_done_once(spark, tmp_path):
    location = str(tmp_path / "t")
    many_files(spark, location)
    before, schema = content(spark.read.parquet(location)), spark.read.parquet(location).schema
    single = [r.uri for r in compact.data_files(spark, location).where("folder like '%12-01%'").collect()]
    assert compact.compact_files(spark, location, "at") == 2
    files = compact.data_files(spark, location).collect()
    assert len(files) == 3 and [r.uri for r in files if "12-01" in r.folder] == single
    assert content(spark.read.parquet(location)) == before and spark.read.parquet(location).schema == schema
    assert compact.compact_files(spark, location, "at") == 0


def test_compaction_packs_by_size(spark, tmp_path):
    location = str(tmp_path / "t")
    many_files(spark, location)
    before = content(spark.read.parquet(location))
    size = max(r.length for r in compact.data_files(spark, location).collect())
    assert compact.compact_files(spark, location, "at", file_bytes=2 * size) == 2
    counts = [r["count"] for r in compact.data_files(spark, location).groupBy("folder").count().collect()]
    assert content(spark.read.parquet(location)) == before and max(counts) <= 3


@pytest.mark.parametrize("stop", ["while writing aside", "before replacing", "with a partition gone", "before the mark"])
def test_compaction_goes_on_after_a_stop(spark, tmp_path, monkeypatch, stop):
    location = tmp_path / "t"
    many_files(spark, str(location))
    before = content(spark.read.parquet(str(location)))
    replace = compact._replace_partitions

    def stopped(spark, location, partition, schema, aside):
        if stop == "while writing aside":
            (tmp_path / "t" / "_compaction" / aside.split("/")[-1] / "_SUCCESS").unlink()
        elif stop == "with a partition gone":
            for old in next((tmp_path / "t").glob("at=2024-11-01*")).iterdir():
                old.unlink()
        elif stop == "before the mark":
            replace(spark, location, partition, schema, aside)
            (tmp_path / "t" / "_compaction" / aside.split("/")[-1] / "_REPLACED").unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compact, "_replace_partitions", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            compact.compact_files(spark, str(location), "at")
    compact.compact_files(spark, str(location), "at")
    assert content(spark.read.parquet(str(location))) == before
    assert compact.data_files(spark, str(location)).count() == 3
    assert compact.compact_files(spark, str(location), "at") == 0
