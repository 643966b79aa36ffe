"""Graph operators on edge DataFrames: connected components and parent chains.

Both are iterative. Each round is a few joins and aggregations, and the state is
written to the session's checkpoint folder every round, so lineage stays
short and a lost executor costs one round. Rounds run until nothing is left to do;
the driver only learns whether that is so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint_dir, work_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (direction
    ignored; both ends must be nodes). Returns ``id, component``.

    Each round merges every node into the first of itself and its neighbours, in
    an order that is new in each round, and keeps only the edges between merged
    nodes. That leaves at most three quarters of the nodes on average, whatever
    the graph's shape, so all rounds together cost a few times the first one.
    The merges are then followed from the last round back to the first.
    """
    spark = nodes.sparkSession
    folder = work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ids = nodes.select("id").where(F.col("id").isNotNull()).distinct()
    left, merges = stored(_undirected(edges), "edges-0"), []
    while not left.isEmpty():
        place = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("place"), F.col(c).alias("id"))
        ends = left.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*")
        first = ends.groupBy("src").agg(F.min(place("dst")).alias("near")).select(F.col("src").alias("id"), F.least("near", place("src"))["id"].alias("into"))
        merges.append(stored(first, f"merges-{len(merges)}"))
        for end in ("src", "dst"):
            left = left.join(merges[-1].withColumnRenamed("id", end), end).drop(end).withColumnRenamed("into", end)
        left = stored(_undirected(left), f"edges-{len(merges)}")
    if not merges:
        return ids.select("id", F.col("id").alias("component"))
    merged = merges.pop()
    while merges:
        later = merged.select(F.col("id").alias("into"), F.col("into").alias("last"))
        merged = stored(merges.pop().join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into")), f"merged-{len(merges)}")
    smallest = merged.groupBy("into").agg(F.min("id").alias("component"))
    return ids.join(merged.join(smallest, "into").select("id", "component"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Each pair of different linked nodes once."""
    return edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given as ``id, parent``.

    A parent counts only when a node with that id exists. ``depth`` is the
    number of ancestors; ``root`` is the last ancestor (the node itself at
    depth 0). Parent links must not form cycles. Pointer doubling needs only
    log2(depth) rounds.
    """
    checkpoint_dir(nodes.sparkSession)
    ids = nodes.select("id").distinct()
    present = nodes.join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi")
    # state: id, anc (current farthest known ancestor or NULL), depth to anc.
    state = (
        nodes.select("id")
        .join(present.select("id", F.col("parent").alias("anc")), "id", "left")
        .withColumn("depth", F.when(F.col("anc").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))
        .withColumn("root", F.coalesce("anc", "id"))
        .checkpoint()
    )
    # Each round doubles the distance covered, so 64 rounds reach the root of any chain without a cycle.
    for _ in range(64):
        up = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("d2"), F.col("root").alias("root2"))
        nxt = (
            state.join(up, "anc", "left")
            .select(
                "id",
                F.col("anc2").alias("anc"),
                (F.col("depth") + F.coalesce("d2", F.lit(0))).alias("depth"),
                F.coalesce("root2", "root").alias("root"),
            )
            .checkpoint()
        )
        state = nxt
        if nxt.where(F.col("anc").isNotNull()).isEmpty():
            return state.select("id", "depth", "root")
    raise ValueError("parent links form a cycle")
