"""Jobs without reference SQL, checked against plain-Python computations over the same tables."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlake.operators.graph import chain_roots, connected_components
from feedlake.plans import crossfeed, events, models, noise, stix


def rows_of(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def components(nodes, edges):
    uf = UnionFind()
    for n in nodes:
        uf.find(n)
    for a, b in edges:
        uf.union(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[uf.find(n)].append(n)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def py_value_norm(t, v):
    if v is None:
        return None
    v = v.strip(" ")
    if t in ("ip-src", "ip-dst", "domain", "hostname", "md5", "sha256", "email-src"):
        return v.lower()
    if t == "vulnerability":
        return v.upper()
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_indicator_clusters(spark, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    nodes, by_indicator = set(), defaultdict(set)
    for r in rows_of(path, "threat_events"):
        ev = r["Event"]
        if not ev or ev["id"] is None:
            continue
        nodes.add(ev["id"])
        for a in ev["Attribute"] or []:
            if a is None:
                continue
            v = py_value_norm(a["type"], a["value"])
            if v is not None and a["type"] is not None:
                by_indicator[(a["type"], v)].add(ev["id"])
    edges = [(min(s), e) for s in by_indicator.values() for e in s]
    want = components(nodes, edges)
    got = {r.event_id: (r.cluster_id, r.cluster_size) for r in events.event_indicator_clusters(spark, path).collect()}
    assert got == want


def test_stix_object_clusters(spark, tables_dir):
    objs = rows_of(tables_dir, "stix_objects")
    nodes = {o["id"] for o in objs if o["type"] != "relationship"}
    edges = []
    for o in objs:
        if o["type"] == "relationship":
            for ref in (o["source_ref"], o["target_ref"]):
                if ref is not None:
                    nodes.add(ref)
            if o["source_ref"] is not None and o["target_ref"] is not None:
                edges.append((o["source_ref"], o["target_ref"]))
    want = components(nodes, edges)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in stix.stix_object_clusters(spark, tables_dir).collect()}
    assert got == want


def test_components_and_chains_on_small_graphs(spark):
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(12)], "id string")
    edge_list = [("n05", "n01"), ("n01", "n07"), ("n07", "n11"), ("n02", "n03"), ("n09", "n09")]
    edges = spark.createDataFrame(edge_list, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    want = {n: c for n, (c, _) in components([f"n{i:02d}" for i in range(12)], edge_list).items()}
    assert got == want
    forest = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5)], "id bigint, parent bigint")
    chains = {r.id: (r.depth, r.root) for r in chain_roots(forest).collect()}
    assert chains == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (0, 5), 6: (1, 5)}


def test_heavy_hitters_within_bounds(spark, tables_dir):
    counts = Counter()
    for r in rows_of(tables_dir, "threat_events"):
        ev = r["Event"]
        for a in (ev or {}).get("Attribute") or []:
            if a is not None and py_value_norm(a["type"], a["value"]) is not None:
                counts[py_value_norm(a["type"], a["value"])] += 1
    total = sum(counts.values())
    got = {r.value_norm: r.est_share for r in events.attribute_heavy_hitters_approx(spark, tables_dir).collect()}
    for v, n in counts.items():
        if n / total >= 0.01:
            assert v in got
    for v, share in got.items():
        assert counts[v] / total >= 0.005 and abs(share - counts[v] / total) <= 0.002


def test_distinct_ips_daily_within_five_percent(spark, tables_dir, duck):
    exact = dict(
        duck.sql(
            """
            SELECT CAST(try_strptime(regexp_extract(f.path, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d') AS DATE) AS day,
                   count(DISTINCT lower(trim(ip)))
            FROM scanner_noise s JOIN landing_files f USING (file_id)
            WHERE s.junk IS NULL AND regexp_matches(f.path, '^[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}(/[0-9]{2})?/[^/]+$')
            GROUP BY 1 HAVING day IS NOT NULL
            """
        ).fetchall()
    )
    got = {r.day: r.est_ips for r in noise.noise_distinct_ips_daily_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_error(spark, tables_dir, duck):
    delays = defaultdict(list)
    for feed, d in duck.sql(
        """
        SELECT f.feed, TRY_CAST(trunc(TRY_CAST(trim(Event.publish_timestamp) AS DECIMAL(38,9))) AS BIGINT)
                     - TRY_CAST(trunc(TRY_CAST(trim(Event.timestamp) AS DECIMAL(38,9))) AS BIGINT)
        FROM threat_events JOIN landing_files f USING (file_id)
        WHERE trim(Event.publish_timestamp) <> '0'
          AND regexp_matches(trim(Event.publish_timestamp), '^[0-9]+([.][0-9]*)?$')
          AND regexp_matches(trim(Event.timestamp), '^[0-9]+([.][0-9]*)?$')
          AND TRY_CAST(trim(Event.timestamp) AS DOUBLE) < 253402300799
          AND TRY_CAST(trim(Event.publish_timestamp) AS DOUBLE) < 253402300799
        """
    ).fetchall():
        if d is not None:
            delays[feed].append(d)
    for r in events.event_delay_quantiles_approx(spark, tables_dir).collect():
        values = sorted(delays[r.feed])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.delay_seconds]
        assert ranks, (r.feed, r.q)
        lo, hi = r.q * n - 0.01 * n - 1, r.q * n + 0.01 * n + 1
        assert any(lo <= k <= hi for k in ranks), (r.feed, r.q, ranks[:3], lo, hi)


def test_noise_classifier_quality(spark, tables_dir, duck):
    majority = {}
    for ip, mal, ben in duck.sql(
        """
        SELECT lower(trim(s.ip)), count(*) FILTER (WHERE classification = 'malicious'), count(*) FILTER (WHERE classification = 'benign')
        FROM scanner_noise s JOIN landing_files f USING (file_id)
        WHERE s.junk IS NULL
          AND try_strptime(regexp_extract(f.path, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d') >= TIMESTAMP '2024-12-01'
        GROUP BY 1
        """
    ).fetchall():
        if mal != ben:
            majority[ip] = "malicious" if mal > ben else "benign"
    got = {r.ip: r.predicted for r in models.noise_classifier(spark, tables_dir).collect()}
    scored = [ip for ip in majority if ip in got]
    assert scored and sum(got[ip] == majority[ip] for ip in scored) / len(scored) >= 0.85


def same_rows(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_event_merge_is_idempotent_and_order_free(spark, tables_dir, tmp_path):
    ev = spark.read.parquet(f"{tables_dir}/threat_events.parquet")
    files = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
    table = events.event_table(spark, str(tmp_path))
    # The third piece repeats rows of the first under another name.
    for piece in ("file_id % 2 = 1", "file_id % 2 = 0", "file_id % 4 = 1", "file_id % 2 = 1"):
        table.merge(events.event_partials(ev.where(piece), files), piece)
    stored = events.stored_events(table)
    assert same_rows(stored, events.current_events(ev, files).select(stored.columns))


def test_severity_model_beats_majority_on_held_out_records(spark, tables_dir):
    data = models.severity_training_data(spark, tables_dir).where("labelled")
    held_out = F.abs(F.hash("cve_id")) % 5 == 0
    model, labels = models.fit_severity_model(data.where(~held_out))
    test = data.where(held_out)
    predicted = models.predict_severity(model, labels, test).join(test.select("cve_id", "severity"), "cve_id").collect()
    assert predicted
    accuracy = sum(r.predicted_severity == r.severity for r in predicted) / len(predicted)
    majority = Counter(r.severity for r in predicted).most_common(1)[0][1] / len(predicted)
    # Never worse than always naming the commonest class, up to sampling noise of the held-out fifth.
    assert accuracy >= majority - 2 * math.sqrt(majority * (1 - majority) / len(predicted)), (accuracy, majority)
    scored = models.vulnerability_severity_model(spark, tables_dir).collect()
    assert all(r.predicted_severity in labels and 0.0 <= r.confidence <= 1.0 for r in scored)


def test_benign_history_takes_late_days(spark, tables_dir, tmp_path):
    from feedlake.plans import services

    days = services.benign_days(spark.read.parquet(f"{tables_dir}/benign_services.parquet"), spark.read.parquet(f"{tables_dir}/landing_files.parquet"))
    table = services.benign_table(spark, str(tmp_path))
    for piece in ("day(day) % 3 = 1", "day(day) % 3 = 0", "day(day) % 3 = 2", "day(day) % 3 = 0"):
        table.merge(days.where(piece), piece)
    assert same_rows(services.stored_history(table), services.benign_services_history(spark, tables_dir))


def test_history_versions_on_small_snapshots(spark):
    from feedlake.operators.history import versions_from_days

    daily = spark.createDataFrame(
        [("a", "2024-10-01", "x", "c"), ("a", "2024-10-02", "x", "c"), ("a", "2024-10-05", "y", "c"),
         ("a", "2024-10-06", "y", None), ("a", "2024-10-07", "y", None), ("b", "2024-10-03", None, None)],
        "ip string, day string, name string, category string",
    ).withColumn("day", F.col("day").cast("date"))
    got = [(r.ip, str(r.valid_from), r.name, r.category, str(r.valid_to) if r.valid_to else None, r.is_current)
           for r in versions_from_days(daily, "ip", "day", ["name", "category"]).orderBy("ip", "valid_from").collect()]
    assert got == [
        ("a", "2024-10-01", "x", "c", "2024-10-05", False),
        ("a", "2024-10-05", "y", "c", "2024-10-06", False),
        ("a", "2024-10-06", "y", None, None, True),
        ("b", "2024-10-03", None, None, None, True),
    ]


def test_addresses_are_counted_once_per_set_of_common_and_rare_vulnerabilities(spark):
    rng = random.Random(3)
    sets = {f"s{i}": set(rng.sample("abcdefgh", rng.randint(1, 4))) for i in range(20)}
    # a and b are scanned by nearly every address, the others by few.
    scans = {(f"10.0.0.{i}", c) for i in range(60) for c in "abcdefgh" if rng.random() < (0.8 if c in "ab" else 0.05)}
    members = spark.createDataFrame([(s, c) for s, held in sets.items() for c in held], "cve_set string, cve_id string")
    found = crossfeed.addresses_per_set(members, spark.createDataFrame(list(scans), "ip_norm string, cve_id string"), common=20)
    want = {s: len({ip for ip, c in scans if c in held}) for s, held in sets.items()}
    assert dict(found.collect()) == {s: n for s, n in want.items() if n}
