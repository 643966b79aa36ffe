"""The nightly blocklist and published indicators. All events and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from feedlake.plans import stix
from feedlake.plans.blocklist import blocklist_table, current_blocklist, update_blocklist
from feedlake.sinks.tables import FeedTable

UTC = dt.timezone.utc
EVENT = "file_id bigint, Event struct<id:string,timestamp:string,date:string,info:string,Orgc:struct<name:string>,Attribute:array<struct<type:string,category:string,value:string,to_ids:boolean>>>"


def at(day: int, month: int = 11) -> dt.datetime:
    return dt.datetime(2024, month, day, 12, tzinfo=UTC)


def event(file_id, name, when, *attributes):
    stamp = None if when is None else str(int(when.timestamp()))
    return (file_id, (name, stamp, "2024-10-30", "title", ("org",), [(t, None, v, ids) for t, v, ids in attributes]))


@pytest.fixture(scope="module")
def feeds(spark):
    """Six nights: an event replaced, one that grows old, one listed value in two events, and a benign address."""
    events = spark.createDataFrame(
        [
            event(1, "a", at(1), ("ip-src", "192.0.2.1", True), ("domain", "A.example ", True), ("url", "u", False)),
            event(1, "a", at(1), ("ip-src", "192.0.2.1", True), ("domain", "A.example ", True), ("url", "u", False)),
            event(2, "b", at(2), ("ip-dst", "192.0.2.1", True), ("md5", "FF", True), ("comment", "x", True)),
            event(3, "a", at(3), ("domain", "a.example", False), ("url", None, True)),
            event(3, "c", None, ("domain", "undated.example", True)),
            event(5, "b", at(1), ("domain", "older.example", True)),
            event(6, "a", at(9, 12), ("domain", "a.example", True)),
        ],
        EVENT,
    )
    benign = spark.createDataFrame([(4, " 192.0.2.1"), (6, None)], "file_id bigint, ip string")
    landed = [(1, at(1)), (2, at(2)), (3, at(5)), (4, at(7)), (5, at(3, 12)), (6, at(9, 12)), (7, at(20, 12))]
    files = spark.createDataFrame([(i, f"f/{i}", "f", t) for i, t in landed], "file_id bigint, path string, feed string, modified_at timestamp")
    return events, benign, files


def changes(table):
    return sorted((str(r.run_day), r.change, r.kind, str(r.value)) for r in table.read().collect())


EXPECTED = [
    ("2024-11-01", "added", "domain", "a.example"),
    ("2024-11-01", "added", "ip", "192.0.2.1"),
    ("2024-11-02", "added", "hash", "ff"),
    ("2024-11-05", "added", "url", "None"),
    ("2024-11-05", "removed", "domain", "a.example"),
    ("2024-11-07", "removed", "ip", "192.0.2.1"),
    ("2024-12-03", "removed", "hash", "ff"),
    ("2024-12-09", "added", "domain", "a.example"),
    ("2024-12-09", "removed", "url", "None"),
]


def test_one_update_covers_all_nights(spark, feeds, tmp_path):
    table = blocklist_table(spark, str(tmp_path / "t"))
    update_blocklist(table, *feeds)
    assert changes(table) == EXPECTED
    assert [tuple(r) for r in current_blocklist(table.read()).collect()] == [("domain", "a.example")]


def test_night_by_night_with_a_stop_gives_the_same_changes(spark, feeds, tmp_path, monkeypatch):
    events, benign, files = feeds
    table = blocklist_table(spark, str(tmp_path / "t"))

    def stop(*args):
        raise RuntimeError("stopped")

    for night in (at(1), at(2), at(5), at(7), at(7), at(3, 12), at(9, 12)):
        landed = files.where(F.col("modified_at") <= F.lit(night))
        if night == at(5):
            with monkeypatch.context() as patched:
                patched.setattr(FeedTable, "_record", stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    update_blocklist(table, events, benign, landed)
        update_blocklist(table, events, benign, landed)
    assert changes(table) == EXPECTED


def test_no_files_give_no_table(spark, feeds, tmp_path):
    table = blocklist_table(spark, str(tmp_path / "t"))
    update_blocklist(table, feeds[0], feeds[1], feeds[2].limit(0))
    assert not table.exists()


def test_bundles_hold_every_indicator_once(spark, tmp_path):
    from feedlake.plans.events import current_events

    odd = "http://x.example/it's\\a\n]b"
    events = spark.createDataFrame(
        [
            event(1, "a", at(1), ("url", odd, True), ("ip-src", "2001:DB8::1", True), ("ip-dst", "2001:db8::1", True), ("url", " ", True)),
            event(1, "b", None, ("sha256", "AB", True), ("comment", "x", True)),
            event(1, "c", at(1), ("domain", "quiet.example", False)),
        ],
        EVENT,
    )
    files = spark.createDataFrame([(1, "f/1", "f", at(1))], "file_id bigint, path string, feed string, modified_at timestamp")
    stix.indicator_bundles(current_events(events, files)).write.text(str(tmp_path / "bundles"))
    bundles = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "bundles"), lineSep="\n").collect()]
    assert sorted(len(b["objects"]) for b in bundles) == [1, 2] and {b["type"] for b in bundles} == {"bundle"}
    quoted = odd.replace("\\", "\\\\").replace("'", "\\'")
    want = {("a", f"[url:value = '{quoted}']", at(1)), ("a", "[ipv6-addr:value = '2001:db8::1']", at(1)), ("b", "[file:hashes.'SHA-256' = 'ab']", None)}
    rows = stix.published_indicators(spark, str(tmp_path / "bundles"))
    seconds = {(r.event_id, r.pattern, r.s) for r in rows.withColumn("s", F.unix_seconds("valid_from")).collect()}
    assert seconds == {(e, p, t and int(t.timestamp())) for e, p, t in want}
    for r in rows.collect():
        assert r.indicator_id == "indicator--" + str(uuid.uuid5(uuid.UUID(stix.INDICATOR_NAMESPACE), r.pattern + r.event_id))
