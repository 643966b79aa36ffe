"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions import folders, shapes, text, times
from feedlake.functions.times import parse_date


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_date(spark):
    # Unreadable values ("nope", impossible dates) are made up for the test.
    cases = {
        "2024-11-23": dt.date(2024, 11, 23),
        " 2024-11-23 ": dt.date(2024, 11, 23),
        "2024-11-23T01:02:03": dt.date(2024, 11, 23),
        "2024-11-23 01:02": dt.date(2024, 11, 23),
        "23/11/2024": None,
        "2024-02-30": None,
        "nope": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", times.parse_date("x").alias("d")).collect()
    assert {r.x: r.d for r in rows} == cases


def test_epoch_to_timestamp_cuts_fraction_and_guards_range(spark):
    # Unreadable and out-of-range values are made up for the test.
    cases = {
        "1732323723": dt.datetime(2024, 11, 23, 1, 2, 3),
        "0": dt.datetime(1970, 1, 1),
        "1700000000.7": dt.datetime(2023, 11, 14, 22, 13, 20),
        "-1.5": dt.datetime(1969, 12, 31, 23, 59, 59),
        "99999999999999": None,
        "1e10": None,
        "nope": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", times.epoch_to_timestamp("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == cases


def test_epoch_instant_does_not_depend_on_session_zone(spark):
    df = one_column(spark, ["1730615400"]).select(F.unix_seconds(times.epoch_to_timestamp("x")).alias("s"))
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        assert df.first().s == 1730615400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_timestamp(spark):
    cases = {
        "2024-11-23T01:02:03Z": dt.datetime(2024, 11, 23, 1, 2, 3),
        "2024-11-23T01:02:03+02:00": dt.datetime(2024, 11, 22, 23, 2, 3),
        "2024-11-23 01:02:03": dt.datetime(2024, 11, 23, 1, 2, 3),
        "2024-11-23": dt.datetime(2024, 11, 23),
        "nope": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", times.parse_timestamp("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == cases


def test_stamp_grains():
    load = dt.datetime(2024, 12, 1, 10, 37, 12, tzinfo=dt.timezone.utc)
    assert times.stamp_value(load, "day") == dt.date(2024, 12, 1)
    assert times.stamp_value(load, "hour") == dt.datetime(2024, 12, 1, 10, tzinfo=dt.timezone.utc)
    with pytest.raises(ValueError):
        times.stamp_value(load, "week")


def test_folder_periods(spark):
    cases = {
        "feed/2024/11/23/b.json": (dt.datetime(2024, 11, 23), dt.date(2024, 11, 23), None),
        "feed/2024/11/24/05/e.json": (dt.datetime(2024, 11, 24, 5), dt.date(2024, 11, 24), dt.datetime(2024, 11, 24, 5)),
        "feed/2024/13/40/g.json": (None, None, None),
        "feed/2024/11/24/24/h.json": (None, None, None),
        "feed/misc/h.json": (None, None, None),
        "feed/2024/11/23/05": (dt.datetime(2024, 11, 23), dt.date(2024, 11, 23), None),
    }
    rows = one_column(spark, list(cases)).select(
        "x", folders.folder_start("x").alias("s"), folders.folder_day("x").alias("d"), folders.folder_hour("x").alias("h")
    ).collect()
    assert {r.x: (r.s, r.d, r.h) for r in rows} == cases


def test_value_norm(spark):
    df = spark.createDataFrame(
        [("ip-dst", " 2001:DB8::1 "), ("vulnerability", "cve-2024-1 "), ("url", " http://A.example/X "), ("md5", None)],
        "t string, v string",
    )
    got = [r.n for r in df.select(text.value_norm("t", "v").alias("n")).collect()]
    assert got == ["2001:db8::1", "CVE-2024-1", "http://A.example/X", None]


def expected_string_array(raw):
    """The rule for pinning JSON text to a list of strings, written with Python's json module."""
    if raw is None:
        return None
    try:
        doc = json.loads(raw)
    except ValueError:
        return None
    if isinstance(doc, str):
        try:
            doc = json.loads(doc)
        except ValueError:
            return None
    if not isinstance(doc, list):
        return None
    out = []
    for e in doc:
        if e is None:
            out.append(None)
        elif isinstance(e, str):
            out.append(e)
        else:
            out.append(json.dumps(e, separators=(",", ":"), sort_keys=True))
    return out


def test_string_array_from_json_text_matches_brute_force(spark, tables_dir):
    # Odd shapes, including unparseable text, made up for the test.
    odd = ['["a","b"]', '"[\\"disputed\\"]"', "nope", "[]", "[1, 2]", '[{"tags":["x"],"sourceIdentifier":"s"}]', "[null]", '{"a":1}', None]
    df = spark.read.parquet(f"{tables_dir}/vulnerabilities.parquet").select(F.col("cveTags_json").alias("x"))
    df = df.unionByName(one_column(spark, odd))
    rows = df.select("x", shapes.json_text_to_string_array(F.col("x")).alias("tags")).collect()
    for r in rows:
        assert r.tags == expected_string_array(r.x), r.x


def test_string_array_keeps_numbers_as_written(spark):
    df = one_column(spark, ['[1.50, 1e3, 2.0, -0, "1.50", true, {"b":1,"a":2}]', '"[2.0]"'])
    got = [r.tags for r in df.select(shapes.json_text_to_string_array(F.col("x")).alias("tags")).collect()]
    assert got == [["1.50", "1e3", "2.0", "-0", "1.50", "true", '{"a":2,"b":1}'], ["2.0"]]


def test_string_array_from_typed_arrays(spark):
    df = spark.createDataFrame([([1, 2], ["a"], [{"s": "p", "t": ["d"]}], 5)], "n array<bigint>, s array<string>, o array<struct<s:string,t:array<string>>>, k bigint")
    out = df.select(
        *[shapes.to_string_array(c, df.schema[c].dataType).alias(c) for c in df.columns]
    ).first()
    assert out.n == ["1", "2"] and out.s == ["a"] and out.o == ['{"s":"p","t":["d"]}'] and out.k is None


def test_rename_nested_field_keeps_null_structs(spark):
    df = spark.createDataFrame([({"a": 1, "t": "x"},), (None,)], "r struct<a:int,t:string>")
    out = shapes.rename_nested_field(df, "r", "t", "t2")
    assert out.schema["r"].dataType.fieldNames() == ["a", "t2"]
    assert [row.r for row in out.collect()][1] is None
    assert shapes.rename_nested_field(df, "r", "missing", "z") is df
    assert shapes.rename_nested_field(df, "nope", "t", "z") is df


def test_nested_to_json_round_trips(spark, tables_dir):
    noise = spark.read.parquet(f"{tables_dir}/scanner_noise.parquet")
    as_text = shapes.nested_to_json(noise)
    nested = [f.name for f in noise.schema.fields if isinstance(f.dataType, shapes.NESTED_TYPES)]
    back = as_text.select(*[F.from_json(c, noise.schema[c].dataType).alias(c) if c in nested else c for c in noise.columns])
    assert back.exceptAll(noise).count() == 0 and noise.exceptAll(back).count() == 0
    assert as_text.where(F.col("raw_data").isNull()).count() == noise.where(F.col("raw_data").isNull()).count()


def test_scalars_to_string_and_unwrap(spark):
    df = spark.createDataFrame(
        [(7, True, dt.datetime(2024, 1, 1, 0, 0, 0, 120000), {"a": 1}, dt.date(2024, 12, 1))],
        "n bigint, b boolean, t timestamp, s struct<a:int>, stamp date",
    )
    out = shapes.scalars_to_string(df, exclude=["stamp"]).first()
    assert (out.n, out.b, out.t) == ("7", "true", "2024-01-01 00:00:00.12")
    assert out.stamp == dt.date(2024, 12, 1)
    lifted = shapes.unwrap_struct(df, "s", keep=["n"])
    assert lifted.columns == ["n", "a"]


def test_maps_become_json_too(spark):
    df = spark.createDataFrame([({"a": 1, "b": None},), (None,)], "m map<string,int>")
    assert [r.m for r in shapes.nested_to_json(df).collect()] == ['{"a":1,"b":null}', None]


def test_folder_periods_do_not_depend_on_session_zone(spark):
    df = one_column(spark, ["feed/2024/11/24/05/e.json", "feed/2024/11/24/e.json"]).select(
        F.unix_seconds(folders.folder_start("x")).alias("s"), folders.folder_day("x").alias("d")
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.s, r.d) for r in rows] == [(1732424400, dt.date(2024, 11, 24)), (1732406400, dt.date(2024, 11, 24))]


def test_dates_need_a_time_behind_them_and_long_patterns_parse(spark):
    from feedlake.functions.times import leading_date, parse_date
    from feedlake.plans.stix import COMPARISON_PATTERN

    texts = ["2024-11-23", "2024-11-23 nope", "2024-11-23T10:00:00Z", "2024-11-23Z", "2024-11-23 10:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t").alias("a"), leading_date("t").alias("b")).collect()
    assert {r.t for r in rows if r.a} == {texts[0], texts[2], texts[4]} and all(r.b for r in rows)
    pattern = "[url:value = '" + "a\\'" * 20000 + "']"
    found = spark.createDataFrame([(pattern,)], "p string").select(F.length(F.regexp_extract("p", COMPARISON_PATTERN, 3))).first()[0]
    assert found == 60000


def test_only_a_real_time_may_follow_a_date(spark):
    good = ["2024-11-23", " 2024-11-23 ", "2024-11-23 7", "2024-11-23T10:00:00Z", "2024-11-23 23:59:59.5 +02:00", "2024-11-23T10:00"]
    bad = ["2024-11-23 99:99 nope", "2024-11-23T24:00:00", "2024-11-23 10:60", "2024-11-23 nope", "2024-02-30", "2024-11-23T"]
    frame = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r[0] for r in frame.select(parse_date("t")).collect()]
    assert got == [dt.date(2024, 11, 23)] * len(good) + [None] * len(bad)
