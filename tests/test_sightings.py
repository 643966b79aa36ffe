"""Sightings of reported addresses against brute force, on tables and on a restarted stream. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from feedlake.streaming import sightings

START = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
EVENT = "Event struct<id:string,Attribute:array<struct<type:string,value:string>>>, t timestamp"


def made_up_rows(n):
    rng = random.Random(5)
    at = lambda: START + dt.timedelta(hours=rng.randint(0, 600))
    ips = ["10.0.0.1", " 10.0.0.2", "FE80::1", "", None]
    element = lambda: (rng.choice(["ip-src", "ip-dst", "domain"]), rng.choice(ips))
    events = [((rng.choice(["1", "2", None]), [element() for _ in range(rng.randint(0, 3))]), at()) for _ in range(n)] + [(None, START), (("3", None), START)]
    noise = [(rng.choice(ips), rng.choice([None, None, None, "broken"]), at()) for _ in range(n)]
    return sorted(events, key=lambda r: r[1]), sorted(noise, key=lambda r: r[2])


def brute_force(events, noise):
    plain = lambda ip: ip.strip(" ").lower() if ip else None
    reports = {(e[0], plain(ip), t) for e, t in events if e and e[0] for kind, ip in e[1] or [] if kind != "domain" and plain(ip)}
    found = set()
    for event, ip, t in reports:
        seen = [s for other, junk, s in noise if junk is None and plain(other) == ip and t <= s <= t + dt.timedelta(days=7)]
        if seen:
            found.add((event, ip, t, min(seen), len(seen)))
    return found


def utc(rows):
    return {tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows}


def test_tables_and_restarted_streams_equal_brute_force(spark, tmp_path):
    events, noise = made_up_rows(80)
    want = brute_force(events, noise)
    frames = [(events, EVENT), (noise, "ip string, junk string, t timestamp")]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in frames]
    pair = lambda e, n: sightings.match_sightings(sightings.reported_addresses(e, "t"), sightings.scanner_sightings(n, "t"))
    assert want and utc(sightings.first_sightings(pair(*tables)).collect()) == want

    for side in "01":
        os.makedirs(tmp_path / side)
    streams = [spark.readStream.schema(table.schema).parquet(str(tmp_path / side / "*")) for table, side in zip(tables, "01")]
    for release in range(2):
        for side, (rows, schema) in zip("01", frames):
            half = rows[: len(rows) // 2] if release == 0 else rows[len(rows) // 2 :]
            spark.createDataFrame(half, schema).coalesce(1).write.parquet(str(tmp_path / side / f"r{release}"))
        sightings.run_alerts(pair(*streams), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert utc(sightings.stored_alerts(spark, str(tmp_path / "out")).collect()) == want


def test_often_reported_and_often_seen_addresses_are_not_paired(spark):
    """20,000 reports and 20,000 sightings of one made-up address would be 400 million pairs."""
    at = (F.lit(START) + F.make_dt_interval(secs=F.col("id"))).alias("t")
    reports = spark.range(20_000).select(F.col("id").cast("string").alias("event_id"), F.lit("10.0.0.1").alias("ip"), at.alias("reported_at"))
    seen = spark.range(20_000).select(F.lit("10.0.0.1").alias("seen_ip"), at.alias("seen_at"))
    matched = sightings.match_sightings(reports, seen)
    assert matched.count() == 40_000
    found = sightings.first_sightings(matched)
    assert found.agg(F.count("event_id"), F.sum("n_rows"), F.count_if(F.col("first_sighting") == F.col("reported_at"))).first()[:] == (20_000, 200_010_000, 20_000)
