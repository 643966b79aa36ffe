"""Shared fixtures: one local Spark session, the test tables, and a DuckDB view of them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "landing_files", "threat_events", "scanner_noise", "benign_services", "vulnerabilities",
    "stix_objects", "advisories", "snapshot_log",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from feedlake.session import build_session

    import tempfile

    warehouse = tempfile.mkdtemp(prefix="feedlake-tests-warehouse-")
    session = build_session("feedlake-tests", master="local[4]", shuffle_partitions=8, conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return data_dir("sf0.01")


def duck_over(folder: str):
    """A DuckDB connection with the feed tables of ``folder`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_over(tables_dir)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def normalise(v):
    """A comparable, hashable form of a result value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normalise(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def bag(rows, columns):
    from collections import Counter

    return Counter(tuple(normalise(r[c]) for c in columns) for r in rows)


def assert_same_bag(spark_df, duck_rel, label=""):
    """The Spark result and the DuckDB result hold the same rows, as bags, column by column name."""
    columns = spark_df.columns
    got = bag([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    names = [d[0] for d in duck_rel.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"{label}: reference lacks columns {missing}"
    want = bag([dict(zip(names, r)) for r in duck_rel.fetchall()], columns)
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"{label}: {sum(only_got.values())} rows only in job, {sum(only_want.values())} only in reference; "
        f"e.g. job {list(only_got)[:2]} reference {list(only_want)[:2]}"
    )
