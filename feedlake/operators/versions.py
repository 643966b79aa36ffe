"""Keeping the newest version of each keyed record.

Feeds re-deliver records: an event id or a CVE id arrives many times, with
newer versions, out of order, and as exact repeats. The current state keeps,
per key, the version that is greatest under an ordering of columns (NULLs
rank lowest), plus how many rows carried the key.

The work is an aggregation ``max(struct(order..., payload...))`` per key, which
Spark combines map-side before the shuffle, so a hot key (one organisation or
one id with a third of all rows) costs one partial row per task, never a
group gathered in one place.

Stored states (:mod:`feedlake.sinks.merged`) hold one partial per
``(key, source)``, where a source is the file a row came from, so merging a
file again changes neither the version nor the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEST = "_best"
COUNT = "_n"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def version_partials(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], payload: Sequence[str | Column], source: str | Column
) -> DataFrame:
    """Per ``(key, source)``: the best version (a struct of order then payload columns) and the row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys, source).agg(
        F.max(F.struct(*_cols(order), *_cols(payload))).alias(BEST), F.count(F.lit(1)).alias(COUNT)
    )


def current_versions(partials: DataFrame, key: str | Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Per key: the best version over all sources (as ``_best``) and the total row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return partials.groupBy(*keys).agg(F.max(BEST).alias(BEST), F.sum(COUNT).alias(count_name))


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], payload: Sequence[str | Column], count_name: str | None = None
) -> DataFrame:
    """One row per key: the greatest ``order`` version, exposed as ``_best``, and optionally a row count."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.max(F.struct(*_cols(order), *_cols(payload))).alias(BEST)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)
