"""One schema for all batches of a feed, declared or found before the first write. All files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlake.ingest import FeedSpec, ingest
from feedlake.sinks.tables import FeedTable
from feedlake.sources.readers import read_files
from tests.conftest import bag
from tests.test_sources_and_ingest import put

L = dt.datetime(2024, 12, 1, 10, tzinfo=dt.timezone.utc)


def rows(df):
    return bag([r.asDict(recursive=True) for r in df.collect()], sorted(df.columns))


def load_days(spark, store, spec, days):
    for day in days:
        assert ingest(spark, store, spec, day, load_time=L).status != "skipped"
    return FeedTable(spark, spec.table, spec.location).read().drop("timeperiod_loaded_by")


def test_csv_columns_by_name_with_types(spark, tmp_path):
    store = str(tmp_path)
    files = [put(store, "a.csv", 'ip,level,when\n1.1.1.1,2,2024-11-01\n"a\nb",x,nope\n'), put(store, "b.csv.gz", "level,ip,more\n07,2.2.2.2,z\n1.5,,\n"), put(store, "empty.csv", "")]
    got = read_files(spark, files, "csv", schema="ip string, level bigint, when date")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("1.1.1.1", 2, dt.date(2024, 11, 1)), ("a\nb", None, None), ("2.2.2.2", 7, None), (None, None, None)], key=str
    )
    assert read_files(spark, files[2:], "csv", schema="ip string").collect() == []
    assert read_files(spark, files[:1], "csv", line_breaks=False).count() == 3


def test_json_documents_lacking_nested_fields(spark, tmp_path):
    a = put(str(tmp_path), "a.stix", '{"id": "b1", "objects": [{"id": "x", "labels": ["l"]}]}')
    b = put(str(tmp_path), "b.stix", '{\n"id": "b2"}')
    schema = "id string, objects array<struct<id:string,labels:array<string>,confidence:bigint>>"
    got = read_files(spark, [a, b], "stix", multiline=True, schema=schema)
    assert got.schema.simpleString() == f"struct<{schema.replace(' string', ':string', 1).replace(', objects ', ',objects:')}>"
    assert {r.id: r.objects and [tuple(o) for o in r.objects] for r in got.collect()} == {"b1": [("x", ["l"], None)], "b2": None}


def test_parquet_with_declared_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "n int, s string").write.parquet(str(tmp_path / "p"))
    files = [str(p) for p in (tmp_path / "p").glob("*.parquet")]
    got = read_files(spark, files, "parquet", schema="n bigint, other string")
    assert [tuple(r) for r in got.collect()] == [(1, None)]


@pytest.mark.parametrize(
    "kind, files",
    [
        ("json", ['{"n": 5, "o": {"a": 1}}\n', '{"n": "five", "o": {"b": [1]}}\n', '{"n": 1.5, "o": null}\nbroken\n', '{"o": {"a": 2.5}}\n']),
        ("xml", ['<r><x k="1"><s a="1">t</s><m>1</m></x></r>', "<r><x><s>u</s><m>1</m><m>2</m></x></r>", '<r><x k="z"><s/></x></r>', "<r><x><new>1</new></x></r>"]),
        ("csv", ["a,b\n1,2\n", "a,b\n3,\n", "a,b\nx,y\n", "a,b\n,\n"]),
    ],
)
def test_chunked_catchup_equals_one_load(spark, tmp_path, kind, files):
    store = str(tmp_path / "store")
    for i, text in enumerate(files, 1):
        put(store, f"f/2024/11/0{i}/x.{kind}", text)
    tables = []
    for chunk in (None, 1, 3):
        spec = FeedSpec("f", (kind,), "t.f", str(tmp_path / f"t{chunk}"), row_tag="x")
        assert ingest(spark, store, spec, "2024/11/01", catchup=True, load_time=L, max_files_per_load=chunk).n_files == 4
        tables.append(FeedTable(spark, "t.f", spec.location).read())
    assert {f.name: f.dataType for f in tables[0].schema} == {f.name: f.dataType for f in tables[1].schema} == {f.name: f.dataType for f in tables[2].schema}
    assert rows(tables[0]) == rows(tables[1]) == rows(tables[2])


def test_tag_arrays_keep_numbers_and_objects_as_written(spark, tmp_path):
    store = str(tmp_path / "store")
    put(store, "v/2024/11/01/a.json", '{"id": "1", "cveTags": [1, 2.50]}\n{"id": "2", "cveTags": ["w", {"b": 1, "a": 2}]}\n')
    put(store, "v/2024/11/02/b.json", '{"id": "3", "cveTags": "[\\"disputed\\"]"}\n{"id": "4", "cveTags": "nope"}\n{"id": "5", "cveTags": []}\n')
    put(store, "v/2024/11/03/c.json", '{"id": "6"}\n')
    spec = FeedSpec("v", ("json",), "t.v", str(tmp_path / "t"), rule="vulnerability", types="cveTags string")
    table = load_days(spark, store, spec, ("2024/11/01", "2024/11/02", "2024/11/03"))
    assert {r.id: r.cveTags for r in table.collect()} == {
        "1": ["1", "2.50"], "2": ["w", '{"a":2,"b":1}'], "3": ["disputed"], "4": None, "5": [], "6": None,
    }
