"""Connected components of long chains: right labels, and work that grows no faster than the graph."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlake.operators.graph import connected_components
from feedlake.session import checkpoint_dir


def _stored(spark) -> int:
    """Bytes kept in the checkpoint folder."""
    folder = checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def _stored_for_chain(spark, length: int) -> int:
    name = lambda n: F.format_string("node-%09d", n)
    numbers, before = spark.range(length), _stored(spark)
    edges = numbers.where("id > 0").select(name(F.col("id")).alias("src"), name(F.col("id") - 1).alias("dst"))
    labels = connected_components(numbers.select(name(F.col("id")).alias("id")), edges)
    assert [tuple(r) for r in labels.groupBy("component").count().collect()] == [("node-000000000", length)]
    return _stored(spark) - before


def test_rounds_get_smaller_on_long_chains(spark):
    assert _stored_for_chain(spark, 32_000) < 16 * _stored_for_chain(spark, 2_000)


def test_nodes_without_links_stand_alone(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    edges = spark.createDataFrame([("a", "a"), ("b", None)], "src string, dst string")
    assert sorted(tuple(r) for r in connected_components(nodes, edges).collect()) == [("a", "a"), ("b", "b")]
