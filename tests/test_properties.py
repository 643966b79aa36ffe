"""Properties: parsers agree with plain-Python versions on generated text; schema merging laws; load plans."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedlake.functions import folders, times
from feedlake.sinks.schemas import merge_schemas

DIGITS = st.text("0123456789", min_size=1, max_size=15)
EPOCH_TEXT = st.one_of(
    DIGITS,
    st.builds(lambda a, b: f"{a}.{b}", DIGITS, DIGITS),
    st.builds(lambda s, a: s + a, st.sampled_from(["-", "+", " ", ""]), DIGITS),
    st.builds(lambda a: "." + a, DIGITS),
    st.text(max_size=8),
    st.just("1e10"),
)


def py_epoch(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        secs = int(Decimal(t))
    except InvalidOperation:
        return None
    if not -62135596800 <= secs <= 253402300799:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)


@settings(max_examples=5, deadline=None)
@given(st.lists(EPOCH_TEXT, min_size=50, max_size=200))
def test_epoch_parser_agrees_with_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", times.epoch_to_timestamp("x").alias("t")).collect()
    for r in rows:
        assert r.t == py_epoch(r.x), r.x


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 10:00:00", "T01:02", "x", " "])),
    st.text(max_size=12),
)


def py_date(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?", t):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_date_parser_agrees_with_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", times.parse_date("x").alias("d")).collect()
    for r in rows:
        assert r.d == py_date(r.x), r.x


SEGMENT = st.one_of(st.integers(0, 99).map(lambda i: f"{i:02d}"), st.sampled_from(["misc", "2024", "x"]))
PATH = st.builds(
    lambda root, y, parts, name: "/".join([root, y, *parts, name]),
    st.sampled_from(["feed", "feed_v2"]),
    st.sampled_from(["2024", "2023", "abcd"]),
    st.lists(SEGMENT, min_size=0, max_size=4),
    st.sampled_from(["a.json", "_tmp-b.json", "c.csv.gz"]),
)


def py_folder(path):
    m = re.fullmatch(r"[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/([0-9]{2}))?/[^/]+", path)
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4) or 0))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(PATH, min_size=50, max_size=200))
def test_folder_period_agrees_with_python(spark, paths):
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", folders.folder_start("p").alias("s")).collect()
    for r in rows:
        assert r.s == py_folder(r.p), r.p


def structs(depth=2):
    leaf = st.sampled_from([StringType(), LongType()])
    if depth == 0:
        return leaf
    inner = st.one_of(leaf, st.deferred(lambda: structs(depth - 1)), st.builds(lambda t: ArrayType(t, True), leaf))
    return st.lists(st.tuples(st.sampled_from("abcde"), inner), min_size=1, max_size=4, unique_by=lambda t: t[0]).map(
        lambda fs: StructType([StructField(n, t, True) for n, t in fs])
    )


@settings(max_examples=200, deadline=None)
@given(structs(), structs())
def test_schema_merge_laws(a, b):
    same, conflicts = merge_schemas(a, a)
    assert same == a and not conflicts
    merged, conflicts = merge_schemas(a, b)
    assert merged.fieldNames()[: len(a.fields)] == a.fieldNames()
    assert set(merged.fieldNames()) == set(a.fieldNames()) | set(b.fieldNames())
    again, _ = merge_schemas(merged, b)
    if not conflicts:
        assert again == merged


def test_load_batch_plan_has_no_shuffle_and_no_python(spark, tmp_path):
    from feedlake.ingest import FeedSpec, build_batch

    path = os.path.join(str(tmp_path), "noise/2024/11/01/00/a.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write(json.dumps({"ip": "1.1.1.1", "raw_data": {"temporal_data": "0", "scan": [{"port": 1}]}}) + "\n")
    spec = FeedSpec("noise", ("json",), "t.n", str(tmp_path / "t"), rule="scanner_noise", stamp_grain="hour")
    batch = build_batch(spark, spec, [path], dt.datetime(2024, 12, 1, 10, tzinfo=dt.timezone.utc))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan and "FileScan json" in plan
    assert batch.where(F.col("ip") == "1.1.1.1").count() == 1
