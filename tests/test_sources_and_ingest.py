"""Listing, selection, readers, feed rules and whole loads on small stores built by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from feedlake.ingest import FeedSpec, argument_problem, ingest
from feedlake.operators import rules
from feedlake.sinks.tables import FeedTable
from feedlake.sources import manifest, readers
from feedlake.stores import store_address

L = dt.datetime(2024, 12, 1, 10, 37, 12, tzinfo=dt.timezone.utc)


def put(root, rel, text, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if rel.endswith(".gz"):
        data = gzip.compress(data)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def folder_store(tmp_path):
    store = str(tmp_path / "store")
    for rel in (
        "feed/2024/11/22/a.json",
        "feed/2024/11/23/b.json",
        "feed/2024/11/23/c.json.gz",
        "feed/2024/11/23/d.geojson",
        "feed/2024/11/24/05/e.json",
        "feed/2024/11/24/06/f.json",
        "feed/2024/13/40/g.json",
        "feed/misc/h.json",
        "feed_v2/2024/11/23/i.json",
        "feed/2024/11/24/06/_tmp-j.json",
    ):
        put(store, rel, '{"id": "1"}\n')
    put(store, "feed/2024/11/25/empty.json", "")
    return store


def names(df):
    return sorted(os.path.basename(r.path) for r in df.select("path").collect())


def test_listing_includes_empty_and_hidden_files(spark, folder_store):
    files = manifest.list_files(spark, folder_store, "feed")
    assert "empty.json" in names(files) and "_tmp-j.json" in names(files)
    assert "i.json" not in names(files)
    assert {r.length for r in files.where(F.col("path").endswith("empty.json")).collect()} == {0}


def test_period_and_catchup_selection(spark, folder_store):
    files = manifest.list_files(spark, folder_store)
    json_only = lambda df: manifest.filter_file_type(df, "json")
    assert names(json_only(manifest.select_period(files, "feed", "2024/11/23"))) == ["b.json"]
    assert names(manifest.filter_file_type(manifest.select_period(files, "feed", "2024/11/23"), "json.gz")) == ["c.json.gz"]
    assert names(json_only(manifest.select_period(files, "feed", "2024/11/24"))) == ["_tmp-j.json", "e.json", "f.json"]
    assert names(json_only(manifest.select_period(files, "feed", "2024/11/24/05"))) == ["e.json"]
    assert names(json_only(manifest.select_period(files, "feed", "2024/11/2"))) == []
    assert names(json_only(manifest.select_catchup(files, "feed", "2024/11/23"))) == ["_tmp-j.json", "b.json", "e.json", "empty.json", "f.json"]
    assert names(json_only(manifest.select_catchup(files, "feed", "2024/11/24/06"))) == ["_tmp-j.json", "empty.json", "f.json"]
    with pytest.raises(ValueError):
        manifest.select_catchup(files, "feed", "2024/11")
    folders = {r.folder: r.n_files for r in manifest.catchup_folders(files, "feed", "2024/11/24").collect()}
    assert folders == {"feed/2024/11/24/05": 1, "feed/2024/11/24/06": 2, "feed/2024/11/25": 1}


def test_csv_reads_by_header_and_refuses_reordered_headers(spark, tmp_path):
    a = put(str(tmp_path), "a.csv", 'ip,name\n1.1.1.1,"x, ""y"""\n2.2.2.2,\n')
    b = put(str(tmp_path), "b.csv.gz", "ip,name\n3.3.3.3,z \n")
    rows = readers.read_csv(spark, [a, b]).collect()
    assert [(r.ip, r.name) for r in rows] == [("1.1.1.1", 'x, "y"'), ("2.2.2.2", None), ("3.3.3.3", "z ")]
    c = put(str(tmp_path), "c.csv", "name,ip\nq,4.4.4.4\n")
    with pytest.raises(Exception, match="(?i)header"):
        readers.read_csv(spark, [a, c]).collect()


def test_json_lines_inference_and_damaged_lines(spark, tmp_path):
    # The damaged line "{bad" is made up for the test.
    p = put(str(tmp_path), "x.json", '{"id":"1234","n":1,"t":"2024-11-23T01:02:03Z","d":"2024-11-23"}\n\n{bad\n')
    hidden = put(str(tmp_path), "_tmp-y.json", '{"id":"5","n":2}\n')
    df = readers.read_json_lines(spark, [p])
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types == {"d": "string", "id": "string", "n": "bigint", "t": "timestamp", "_corrupt_record": "string"}
    assert df.columns[-1] == "_corrupt_record"
    assert sorted(r._corrupt_record or "" for r in df.collect()) == ["", "{bad"]
    both = readers.read_json_lines(spark, [p, hidden])
    assert both.count() == 3
    bad = readers.damaged_lines(spark, [p, hidden]).collect()
    assert [r.line for r in bad] == ["{bad"]


def test_each_line_is_either_loaded_or_reported_as_damaged(spark, tmp_path):
    # Damaged lines made up for the test: text around an object, two objects, an array, early ends, invalid UTF-8.
    bad = ['{"a":3} xx', '{"a":4}{"a":5}', '[{"a":2}]', '{"a":1}] {"b":1}', '{"a":1},"b":{}', '{"a":', "7", "\ufeff{"]
    good = ['{"a":1}', ' {"a":2} ', '{"a":1,"b":{"c":[1]}}', "{}"]
    path = put(str(tmp_path), "x +%.json", "\n".join([*bad, "", *good]) + "\n")
    hidden = put(str(tmp_path), "_tmp-y.json.gz", 'no\n{"a":9}\n')
    with open(path, "ab") as file:
        file.write(b"{\"a\xff\n")
    got = [(r.uri, r.line) for r in readers.damaged_lines(spark, [path, hidden]).collect()]
    assert sorted(got)[:1] == [(hidden, "no")] and {u for u, _ in got[1:]} <= {path, hidden}
    assert sorted(line for _, line in got if "\ufffd" not in line) == sorted(["no", *bad])
    for schema in (None, "a bigint"):
        loaded = readers.read_json_lines(spark, [path, hidden], schema, drop_damaged=True)
        assert sorted(r.a or 0 for r in loaded.collect()) == [0, 1, 1, 2, 9]


def test_every_format_reads_files_with_a_leading_underscore(spark, tmp_path):
    csv = [put(str(tmp_path), name, f"a,b\n{i},x\n") for i, name in enumerate(("p.csv", "_q.csv", "_r.csv.gz"))]
    assert sorted(r.a for r in readers.read_csv(spark, csv).collect()) == ["0", "1", "2"]
    xml = [put(str(tmp_path), name, f'<r><item id="{i}"/></r>') for i, name in enumerate(("p.xml", "_q.xml"))]
    assert sorted(r._id for r in readers.read_xml(spark, xml, "item").collect()) == [0, 1]
    documents = [put(str(tmp_path), name, json.dumps({"a": i})) for i, name in enumerate(("m.json", ".n.json"))]
    assert sorted(r.a for r in readers.read_json_multiline(spark, documents).collect()) == [0, 1]
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "t"))
    (part,) = (tmp_path / "t").glob("part-*.parquet")
    hidden = str(tmp_path / "_u.parquet")
    with open(hidden, "wb") as file:
        file.write(part.read_bytes())
    assert readers.read_parquet(spark, [str(part), hidden]).count() == 6


def test_a_load_lists_only_its_periods(spark, folder_store, monkeypatch):
    listed = []
    real = manifest.list_files
    monkeypatch.setattr("feedlake.ingest.list_files", lambda *a, **k: listed.append(real(*a, **k)) or listed[-1])
    spec = FeedSpec("feed", ("json",), "t", folder_store + "-table")
    assert ingest(spark, folder_store, spec, "2024/11/24/06", load_time=L).n_files == 2
    assert names(listed[-1]) == ["_tmp-j.json", "f.json"]
    put(folder_store, "feed/2023/11/30/old.json", '{"id": "1"}\n')
    put(folder_store, "feed/2024/10/30/old.json", '{"id": "1"}\n')
    assert ingest(spark, folder_store, spec, "2024/11/24", catchup=True, load_time=L).n_files == 4
    assert "old.json" not in names(listed[-1])


def test_store_addresses():
    assert store_address("s3a://bucket/a b") == "s3://bucket/a b"
    assert store_address("file:///a/b") == store_address("file:/a/b") == "/a/b"


def test_multiline_json_and_stix_bundle(spark, tmp_path):
    arr = put(str(tmp_path), "a.json", json.dumps([{"id": "1", "t": "2024-11-23T01:02:03Z"}, {"id": "2"}], indent=2))
    df = readers.read_json_multiline(spark, [arr])
    assert df.count() == 2 and df.schema["t"].dataType.simpleString() == "string"
    bundle = put(str(tmp_path), "b.stix", json.dumps({"type": "bundle", "id": "bundle--1", "objects": [{"id": "indicator--1", "type": "indicator"}]}, indent=2))
    one = readers.read_files(spark, [bundle], "stix", multiline=True)
    assert one.count() == 1 and one.first().objects[0].id == "indicator--1"


def test_xml_reads_every_file_plain_and_gzip(spark, tmp_path):
    doc = '<r><item id="{i}"><n u="k">5</n><tag>a</tag><tag>b</tag><t> padded </t></item></r>'
    a = put(str(tmp_path), "2024/11/22/a.xml", doc.format(i=1))
    b = put(str(tmp_path), "2024/11/23/b.xml.gz", doc.format(i=2))
    df = readers.read_files(spark, [a, b], "xml", row_tag="item")
    assert sorted(r._id for r in df.collect()) == [1, 2]
    row = df.first()
    assert row.n._VALUE == "5" and row.n._u == "k" and list(row.tag) == ["a", "b"] and row.t == " padded "
    with pytest.raises(ValueError):
        readers.read_files(spark, [a], "xml")
    single = put(str(tmp_path), "2024/11/24/c.xml", '<r><item id="3"><tag>only</tag></item></r>')
    assert readers.read_files(spark, [single], "xml", row_tag="item").schema["tag"].dataType.simpleString() == "string"
    forced = readers.read_files(spark, [single], "xml", row_tag="item", repeated=("tag",))
    assert [list(r.tag) for r in forced.collect()] == [["only"]]


def test_parquet_and_avro_round_trip(spark, tmp_path):
    src = spark.createDataFrame([(1, (2,), dt.date(2024, 1, 1), ["x", None])], "id int, r struct<a:int>, p date, l array<string>")
    for fmt in ("parquet", "avro"):
        out = str(tmp_path / fmt)
        writer = src.write.mode("overwrite")
        try:
            writer.format(fmt).save(out)
        except Exception:
            writer.format("org.apache.spark.sql.avro.AvroFileFormat").save(out)
        files = [r.uri for r in manifest.filter_file_type(manifest.list_files(spark, out), fmt).collect()]
        back = readers.read_files(spark, files, fmt)
        assert back.schema.simpleString() == src.schema.simpleString()
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_unknown_type_is_refused():
    with pytest.raises(ValueError):
        readers.base_format("txt")


def test_threat_event_rule(spark):
    df = spark.createDataFrame(
        [
            ({"id": "1234", "date": "2024-11-23", "timestamp": "1732323723", "publish_timestamp": "0", "published": True,
              "attribute_count": 2, "Orgc": {"id": "7", "name": "org-a"},
              "Attribute": [{"type": "ip-dst", "value": "192.0.2.1", "comment": None}]}, "x", None),
            (None, None, "{bad"),
        ],
        "Event struct<id:string,date:string,timestamp:string,publish_timestamp:string,published:boolean,attribute_count:bigint,"
        "Orgc:struct<id:string,name:string>,Attribute:array<struct<type:string,value:string,comment:string>>>, extra string, _corrupt_record string",
    ).withColumn("stamp", F.lit("2024-12-01").cast("date"))
    out = rules.apply_feed_rule(df, "threat_event", "stamp")
    assert out.columns == ["id", "date", "timestamp", "publish_timestamp", "published", "attribute_count", "Orgc", "Attribute", "stamp"]
    good, bad = out.collect()
    assert good.date == dt.date(2024, 11, 23) and good.timestamp == dt.datetime(2024, 11, 23, 1, 2, 3)
    assert good.publish_timestamp == dt.datetime(1970, 1, 1) and good.published == "true" and good.attribute_count == "2"
    assert good.Orgc == '{"id":"7","name":"org-a"}' and good.Attribute == '[{"type":"ip-dst","value":"192.0.2.1"}]'
    assert all(v is None for k, v in bad.asDict().items() if k != "stamp")
    with pytest.raises(KeyError):
        rules.apply_feed_rule(df, "no_such_rule", "stamp")
    with pytest.raises(TypeError):
        rules.register_rule("broken", None)


def test_scanner_and_vulnerability_rules(spark):
    noise = spark.createDataFrame([("1.2.3.4", {"scan": [1], "temporal_data": "01"}), ("5.6.7.8", None)], "ip string, raw_data struct<scan:array<bigint>,temporal_data:string>")
    out = rules.apply_feed_rule(noise, "scanner_noise", "s")
    assert out.schema["raw_data"].dataType.fieldNames() == ["scan", "temporal_data_str"]
    assert out.collect()[1].raw_data is None
    vulns = spark.createDataFrame([('["a","b"]',), ("nope",), ("[]",)], "cveTags string")
    assert [r.cveTags for r in rules.apply_feed_rule(vulns, "vulnerability", "s").collect()] == [["a", "b"], None, []]


def event_line(i, ts):
    return json.dumps({"Event": {"id": str(i), "timestamp": str(ts), "date": "2024-11-23", "Attribute": [{"type": "ip-dst", "value": "1.1.1.1"}]}, "extra": "e"})


def test_ingest_day_catchup_and_skip(spark, tmp_path):
    store = str(tmp_path / "store")
    put(store, "events/2024/11/14/a.json", event_line(1, 1731542400) + "\n" + event_line(2, 1731542401) + "\n")
    # "{broken" is a damaged line made up for the test.
    put(store, "events/2024/11/15/03/b.json", event_line(3, 1731639600) + "\n{broken\n")
    put(store, "events/2024/11/15/04/c.json", event_line(4, 1731643200) + "\n")
    put(store, "events/misc/d.json", event_line(5, 1) + "\n")
    spec = FeedSpec("events", ("json",), "t.events", str(tmp_path / "t1"), rule="threat_event")
    first = ingest(spark, store, spec, "2024/11/14", load_time=L)
    assert (first.status, first.n_files, first.n_rows) == ("created", 1, 2)
    second = ingest(spark, store, spec, "2024/11/15", load_time=L)
    assert (second.status, second.n_files, second.n_rows) == ("appended", 2, 3)
    table = FeedTable(spark, spec.table, spec.location, spec.stamp_column).read()
    assert table.where(F.col("id").isNull()).count() == 1
    assert {r.timeperiod_loaded_by for r in table.collect()} == {dt.date(2024, 12, 1)}
    # a catch-up from the first day equals the union of the single-period loads
    catch = FeedSpec("events", ("json",), "t.catch", str(tmp_path / "t2"), rule="threat_event")
    result = ingest(spark, store, catch, "2024/11/14", catchup=True, load_time=L)
    caught = FeedTable(spark, catch.table, catch.location, catch.stamp_column).read()
    assert result.n_files == 3 and caught.exceptAll(table).count() == 0 and table.exceptAll(caught).count() == 0
    # nothing to load: skipped, no table created
    skip_spec = FeedSpec("events", ("json",), "t.skip", str(tmp_path / "t3"), rule="threat_event")
    skipped = ingest(spark, store, skip_spec, "2025/01/01", load_time=L)
    assert skipped.status == "skipped" and not os.path.exists(str(tmp_path / "t3"))
    with pytest.raises(ValueError):
        ingest(spark, store, skip_spec, "2024/11", catchup=True, load_time=L)


def test_argument_checks_in_order():
    assert argument_problem(("txt",), None, "week", "merge", "x", False) == "bad_type"
    assert argument_problem(("xml",), None, "week", "merge", "x", False) == "missing_row_tag"
    assert argument_problem(("xml.gz",), "a", "week", "merge", "x", False) == "bad_grain"
    assert argument_problem(("json",), None, "day", "merge", "x", False) == "bad_mode"
    assert argument_problem(("json",), None, "day", "append", "2024/11", True) == "bad_period"
    assert argument_problem(("json",), None, "day", "append", "2024/02/30", True) == "bad_period"
    assert argument_problem(("json",), None, "hour", "overwrite", "2024/11", False) is None
    assert argument_problem(("csv.gz",), None, "day", "append", "2024/11/23/05", True) is None


def test_hidden_files_merge_with_visible_ones(spark, tmp_path):
    # Records and the damaged line "{bad" are made up for the test.
    visible = put(str(tmp_path), "2024/11/01/00/a.json", '{"b": 1, "s": {"y": "1"}}\n{bad\n')
    hidden = put(str(tmp_path), "2024/11/01/00/_tmp-b.json", '{"a": "x", "b": 2, "s": {"x": true}}\n')
    df = readers.read_json_lines(spark, [visible, hidden])
    assert df.columns == ["a", "b", "s", "_corrupt_record"]
    assert df.schema["s"].dataType.fieldNames() == ["x", "y"]
    assert sorted((r.b or 0) for r in df.collect()) == [0, 1, 2]
    clash = put(str(tmp_path), "2024/11/01/00/_tmp-c.json", '{"b": "text"}\n')
    mixed = readers.read_json_lines(spark, [visible, clash])
    assert mixed.schema["b"].dataType.simpleString() == "string" and mixed.count() == 3


def test_catchup_in_chunks_equals_one_load(spark, tmp_path):
    store = str(tmp_path / "store")
    for day in range(10, 16):
        for part in range(3):
            put(store, f"events/2024/11/{day}/p{part}.json", event_line(day * 10 + part, 1731542400 + day) + "\n")
    whole = FeedSpec("events", ("json",), "t.whole", str(tmp_path / "w"), rule="threat_event")
    chunked = FeedSpec("events", ("json",), "t.chunked", str(tmp_path / "c"), rule="threat_event")
    one = ingest(spark, store, whole, "2024/11/10", catchup=True, load_time=L)
    many = ingest(spark, store, chunked, "2024/11/10", catchup=True, load_time=L, max_files_per_load=7)
    assert (one.n_files, one.n_rows) == (many.n_files, many.n_rows) == (18, 18)
    a = FeedTable(spark, whole.table, whole.location, whole.stamp_column).read()
    b = FeedTable(spark, chunked.table, chunked.location, chunked.stamp_column).read()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    history = FeedTable(spark, chunked.table, chunked.location, chunked.stamp_column).history()
    assert [r.n_files for r in history.orderBy("load_id").collect()] == [6, 6, 6]


def test_command_line_load(spark, tmp_path, capsys):
    from feedlake.__main__ import main

    store = str(tmp_path / "store")
    put(store, "events/2024/11/14/a.json", event_line(1, 1731542400) + "\n" + event_line(2, 1731542401) + "\n")
    args = ["--store-root", store, "--root", "events", "--period", "2024/11/14", "--file-type", "json", "--table", "t.cli",
            "--location", str(tmp_path / "cli"), "--rule", "threat_event", "--load-time", "2024-12-01T10:37:12"]
    assert main(args) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (out["status"], out["n_files"], out["n_rows"]) == ("created", 1, 2)
    assert main(args[:-2] + ["--mode", "merge"]) == 2
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"status": "refused", "reason": "bad_mode"}


def test_older_azure_addresses_open_like_new_ones():
    new = "abfss://box@account.dfs.core.windows.net/feed/a.json"
    assert store_address("wasbs://box@account.blob.core.windows.net/feed/a.json") == new == store_address(new)


def test_a_line_break_behind_a_period_is_refused():
    assert argument_problem(("json",), None, "day", "append", "2024/11\n", False) == "bad_period"
