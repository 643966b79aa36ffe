"""Port sets, address counts over spans, versions valid on a day and load differences against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from feedlake.plans.scanners import DailySummaries, frequent_sets, noise_distinct_ips_spans_approx
from feedlake.plans.services import load_changes, versions_at
from tests.conftest import duck_over


def test_frequent_sets_equal_brute_force(spark):
    rng = random.Random(9)
    tools = [(22, 23, 2323), (80, 443), (80, 443, 8080), (22,)]
    baskets = [sorted({*rng.choice(tools), *rng.sample(range(100, 110), rng.randint(0, 2))}) for _ in range(140)] + [[22, 23, *range(100, 110)]]
    for share in (0.05, 7 / 141, 0.3):
        counts = Counter(s for b in baskets for size in range(1, 6) for s in combinations(b, size))
        often = {frozenset(s): n for s, n in counts.items() if n >= share * len(baskets)}
        want = {tuple(sorted(s)): n for s, n in often.items() if len(s) > 1 and not any(s < t for t in often)}
        got = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "ports array<bigint>"), "ports", share).collect()
        assert {tuple(r["items"]): r.n for r in got} == want and all(abs(r.share - r.n / 141) < 1e-9 for r in got)


def test_span_estimates_are_close_and_days_stand_alone(spark, tables_dir, tmp_path):
    exact = duck_over(tables_dir).sql("""
        WITH n AS (SELECT DISTINCT lower(trim(ip)) AS ip, CAST(try_strptime(regexp_extract(f.path, '^[^/]+/(....)/(..)/(..)/', 0)[-11:-2], '%Y/%m/%d') AS DATE) AS day
                   FROM scanner_noise JOIN landing_files f USING (file_id) WHERE junk IS NULL),
        d AS (SELECT DISTINCT day FROM n WHERE day IS NOT NULL)
        SELECT d.day, s, count(DISTINCT ip) FROM d, (SELECT unnest([7, 30, 90]) AS s), n WHERE n.day BETWEEN d.day - CAST(s - 1 AS INTEGER) AND d.day GROUP BY ALL""").fetchall()
    got = {(r.day, r.span_days): r.est_ips for r in noise_distinct_ips_spans_approx(spark, tables_dir).collect()}
    assert set(got) == {(d, s) for d, s, _ in exact}
    assert all(abs(got[d, s] - n) <= 0.05 * n for d, s, n in exact)

    day = lambda d, values: spark.createDataFrame([(dt.date(2024, 1, d), v) for v in values], "day date, ip string")
    summaries = DailySummaries(spark, str(tmp_path / "days"))
    summaries.store(day(1, ["a", "b", "a", None]), "day", "ip")
    summaries.store(day(9, ["b", "c"]), "day", "ip")
    summaries.store(day(9, ["b", "c", "d"]), "day", "ip")
    answers = {(r.day.day, r.span_days): round(r.estimate) for r in summaries.distinct((8, 9)).collect()}
    assert answers == {(1, 8): 2, (1, 9): 2, (9, 8): 3, (9, 9): 4}


def test_versions_at_equals_brute_force_for_very_many_versions(spark):
    rng, first = random.Random(2), dt.date(2020, 1, 1)
    on = lambda n: first + dt.timedelta(days=n)
    cuts = {"many": sorted(rng.sample(range(2000), 900)), "few": [5, 1500], "late": [1990]}
    versions = [(k, on(a), on(b) if b else None, i) for k, own in cuts.items() for i, (a, b) in enumerate(zip(own, own[1:] + [None]))]
    events = [(i, rng.choice(["many", "few", "late", "none"]), on(rng.randint(0, 2100)) if i % 50 else None) for i in range(600)]
    got = versions_at(
        spark.createDataFrame(events, "event int, ip string, day date"),
        spark.createDataFrame(versions, "ip string, valid_from date, valid_to date, v int"), "ip", "day", ["v"],
    )
    valid = lambda ip, day: [v for k, a, b, v in versions if day and k == ip and a <= day and (b is None or day < b)]
    want = {i: (bool(valid(ip, day)), *(valid(ip, day) or [None])) for i, ip, day in events}
    assert {r.event: (r.listed, r.v) for r in got.collect()} == want and got.count() == len(events)


def test_changes_turn_one_load_into_the_next(spark):
    rng = random.Random(3)
    rows = [(day, rng.choice(["a", "b", "c", None]), rng.choice(["x", "y", None])) for day in (1, 2, 4, 5) for _ in range(9)]
    loads = {day: Counter((ip, v) for d, ip, v in rows if d == day) for day in (1, 2, 4, 5)}
    changes = load_changes(spark.createDataFrame(rows, "day int, ip string, v string"), "day", "ip", ["ip", "v"]).collect()
    for before, after in ((1, 2), (2, 4), (4, 5)):
        state = Counter(loads[before])
        for r in (r for r in changes if r.day == after):
            assert state[r.ip, r.v] == r.n_before != r.n_after
            state[r.ip, r.v] = r.n_after
            ips = [{ip for (ip, _), n in loads[d].items() if n} for d in (before, after)]
            assert r.change == ("added" if r.ip not in ips[0] else "removed" if r.ip not in ips[1] else "changed")
        assert +state == +loads[after]
    assert not [r for r in changes if r.day == 1]
