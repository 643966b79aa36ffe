"""Table writes: create, schema-evolving append, partition overwrite, refusal, re-attach."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedlake.sinks.schemas import merge_schemas, type_change_allowed
from feedlake.sinks.tables import FeedTable, SchemaConflictError, latest_load

STAMP = "timeperiod_loaded_by"


def stamped(df, day):
    return df.withColumn(STAMP, F.lit(day).cast("date"))


def ids(table):
    return sorted(r.id for r in table.read().select(F.col("id").cast("string").alias("id")).collect())


def test_partitions_prune_on_the_stamp(spark, tmp_path):
    table = FeedTable(spark, "t.prune", str(tmp_path / "prune"), STAMP)
    table.write(stamped(spark.range(10), "2024-12-01"), "append")
    table.write(stamped(spark.range(5), "2024-12-02"), "append")
    plan = table.read().where(F.col(STAMP) == F.lit("2024-12-02").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and table.read().where(F.col(STAMP) == F.lit("2024-12-02").cast("date")).count() == 5


def test_schema_merge_rules():
    from pyspark.sql.types import StructType

    t = StructType.fromDDL("a int, s struct<x:int>, f float")
    b = StructType.fromDDL("s struct<x:bigint, y:string>, a bigint, f double, n string")
    merged, conflicts = merge_schemas(t, b)
    assert not conflicts
    assert merged.simpleString() == "struct<a:bigint,s:struct<x:bigint,y:string>,f:double,n:string>"
    assert not type_change_allowed(StructType.fromDDL("a string")["a"].dataType, StructType.fromDDL("a bigint")["a"].dataType)


def test_create_at_location_registers_partitioned_table(spark, tmp_path):
    table = FeedTable(spark, "intel.reg", str(tmp_path / "reg"), STAMP)
    table.write(stamped(spark.createDataFrame([(1, "a")], "id int, v string"), "2024-12-01"), "append")
    table.register()
    assert spark.table("intel.reg").count() == 1
    assert (tmp_path / "reg" / f"{STAMP}=2024-12-01").is_dir()
    table.write(stamped(spark.createDataFrame([(2, "b", 1.5)], "id int, v string, extra double"), "2024-12-02"), "append")
    table.register()
    assert "extra" in spark.table("intel.reg").columns and spark.table("intel.reg").count() == 2
    assert dt.date(2024, 12, 2) in [r[0] for r in spark.table("intel.reg").select(STAMP).distinct().collect()]


def test_schema_versions_from_history(spark, tmp_path):
    from feedlake.sinks.tables import schema_versions

    table = FeedTable(spark, "t.versions", str(tmp_path / "versions"), STAMP)
    table.write(stamped(spark.createDataFrame([(1,)], "id int"), "2024-12-01"), "append")
    table.write(stamped(spark.createDataFrame([(2,)], "id int"), "2024-12-02"), "append")
    table.write(stamped(spark.createDataFrame([(3, "x")], "id int, note string"), "2024-12-03"), "append")
    table.write(stamped(spark.createDataFrame([(4,)], "id bigint"), "2024-12-04"), "append")
    got = [(r.load_id, r.n_columns, list(r.added_columns)) for r in schema_versions(table.history()).orderBy("load_id").collect()]
    assert got == [(1, 2, ["id", STAMP]), (3, 3, ["note"]), (4, 3, [])]


def test_register_refuses_to_replace_another_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS other LOCATION '{tmp_path}/other.db'")
    spark.createDataFrame([(1,)], "id int").write.parquet(str(tmp_path / "elsewhere"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS other.kept (id int) USING parquet LOCATION '{tmp_path}/elsewhere'")
    table = FeedTable(spark, "other.kept", str(tmp_path / "kept"), STAMP)
    table.write(stamped(spark.createDataFrame([(2,)], "id int"), "2024-12-01"), "append")
    with pytest.raises(ValueError):
        table.register()
    assert [r.id for r in spark.table("other.kept").collect()] == [1]


def test_latest_load_is_none_only_for_missing_or_empty_history(spark, tmp_path):
    missing = FeedTable(spark, "t.none", str(tmp_path / "none"), STAMP)
    assert not missing.exists() and missing.schema() is None
    assert latest_load(missing.history()).count() == 0
    table = FeedTable(spark, "t.one", str(tmp_path / "one"), STAMP)
    table.write(stamped(spark.createDataFrame([(1,)], "id int"), "2024-12-01"), "append")
    assert latest_load(table.history()).first().load_id == 1
    names = spark.createDataFrame([("t.one",), ("t.none",)], "table_name string")
    got = {r.table_name: r.load_id for r in latest_load(table.history(), names).collect()}
    assert got == {"t.one": 1, "t.none": None}


def stopped_before_history(monkeypatch, write):
    """Run ``write`` so that it fails after its data and before its history row, as a stopped job would."""
    from feedlake.sinks import tables

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "_write_history_row", stop)
        with pytest.raises(KeyboardInterrupt):
            write()


def test_overwrite_repeated_after_a_stop(spark, tmp_path, monkeypatch):
    batch = stamped(spark.createDataFrame([(1,), (2,)], "id int"), "2024-12-01")
    write = lambda: FeedTable(spark, "t.stop", str(tmp_path / "t"), STAMP).write(batch, "overwrite")
    stopped_before_history(monkeypatch, write)
    assert write().n_rows == 2
    assert ids(FeedTable(spark, "t.stop", str(tmp_path / "t"), STAMP)) == ["1", "2"]


def test_keyed_append_repeated_after_a_stop(spark, tmp_path, monkeypatch):
    table = FeedTable(spark, "t.once", str(tmp_path / "t"), STAMP)
    table.write(stamped(spark.createDataFrame([(0,)], "id int"), "2024-12-01"), "append")
    batch = stamped(spark.range(1, 9).selectExpr("cast(id as int) id").repartition(3), "2024-12-01")
    write = lambda: FeedTable(spark, "t.once", str(tmp_path / "t"), STAMP).write(batch, "append", batch_key="b#1")
    stopped_before_history(monkeypatch, write)
    assert write().n_rows == 8
    table.refresh()
    assert table.has_batch("b#1") and not table.has_batch("b#2")
    assert ids(table) == [str(i) for i in range(9)]


def test_columns_without_values_take_the_table_type(spark, tmp_path):
    table = FeedTable(spark, "t.null", str(tmp_path / "t"), STAMP)
    full = "id int, r struct<b:int,a:string>, l array<struct<x:bigint>>"
    table.write(stamped(spark.createDataFrame([(1, (1, "a"), [(5,)])], full), "2024-12-01"))
    # JSON inference takes a column without values for text.
    table.write(stamped(spark.createDataFrame([(2, None, []), (3, None, None)], "id int, r string, l array<string>"), "2024-12-02"))
    rows = {r.id: r for r in table.read().collect()}
    assert rows[2].l == [] and rows[3].l is None and rows[2].r is None and rows[1].l[0].x == 5
    with pytest.raises(SchemaConflictError):
        table.write(stamped(spark.createDataFrame([(4, None, ["word"])], "id int, r string, l array<string>"), "2024-12-03"))


def test_hour_stamps_do_not_depend_on_the_session_zone(spark, tmp_path):
    table = FeedTable(spark, "t.zone", str(tmp_path / "t"), STAMP)
    table.write(spark.createDataFrame([(1,)], "id int").withColumn(STAMP, F.timestamp_seconds(F.lit(1733040000))))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        assert table.read().select(F.unix_timestamp(STAMP)).first()[0] == 1733040000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
