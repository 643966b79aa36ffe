"""Slowly changing history: runs of unchanged values per key over daily snapshots.

A daily snapshot lists each key's value on that day. The history holds one
row per version: the key, the first day of a run of equal values
(``valid_from``), the value, the first day of the next run (``valid_to``, NULL
for the current version) and ``is_current``. Days on which a key is absent
change nothing. NULL is a value of its own.

Each key's days are reduced to one value per day before the ordered window,
so a key that appears in every snapshot costs one row per day, never a group
of all its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.operators.versions import BEST


def daily_best(rows: DataFrame, key: str, day: str, order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """Per (key, day) the greatest struct of ``order`` and then the values; such rows of several pieces merge by maximum."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return rows.where(F.col(day).isNotNull()).groupBy(key, day).agg(F.max(F.struct(*order_cols, *[F.col(v) for v in values])).alias(BEST))


def versions_from_days(daily: DataFrame, key: str, day: str, values: Sequence[str]) -> DataFrame:
    """Collapse ordered daily values into versions: a version starts where the value changes."""
    w = Window.partitionBy(key).orderBy(day)
    same = F.lit(True)
    for v in values:
        same = same & F.lag(v).over(w).eqNullSafe(F.col(v))
    starts = daily.withColumn("_start", F.lag(day).over(w).isNull() | ~same).where(F.col("_start"))
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    return starts.select(
        key,
        F.col(day).alias("valid_from"),
        *values,
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
