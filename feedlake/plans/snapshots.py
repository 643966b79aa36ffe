"""Analytics over a table commit log (one row per snapshot of a target table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.graph import chain_roots
from feedlake.session import read_table
from feedlake.sinks.tables import latest_load as latest_per_table


def snapshot_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits, overwrites and added records per target table and UTC commit day."""
    log = read_table(spark, tables_dir, "snapshot_log")
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("committed_at").cast("timestamp_ntz")))
    return log.groupBy("table_name", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count_if(F.col("operation") == "overwrite").alias("n_overwrites"),
        F.sum(F.coalesce(F.col("summary.added_records"), F.lit(0))).cast("long").alias("added_records"),
    )


def snapshot_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's depth (ancestors reachable through parent links) and chain root."""
    log = read_table(spark, tables_dir, "snapshot_log").select(F.col("snapshot_id").alias("id"), F.col("parent_id").alias("parent"))
    return chain_roots(log).select(F.col("id").alias("snapshot_id"), "depth", F.col("root").alias("root_id"))


def latest_load(spark: SparkSession, tables_dir: str, extra_names: tuple[str, ...] = ("intel.missing",)) -> DataFrame:
    """Most recent snapshot of every table in the log, plus listed names that have none (NULLs)."""
    log = read_table(spark, tables_dir, "snapshot_log")
    names = log.select("table_name").unionByName(spark.createDataFrame([(n,) for n in extra_names], "table_name string"))
    return latest_per_table(
        log, names, key="table_name", order=("committed_at", "snapshot_id"), keep=("snapshot_id", "committed_at")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SNAPSHOT_DAILY_VOLUME_SQL = """
SELECT table_name, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_commits,
       count(*) FILTER (WHERE operation = 'overwrite') AS n_overwrites,
       CAST(sum(coalesce(summary.added_records, 0)) AS BIGINT) AS added_records
FROM snapshot_log GROUP BY ALL"""

SNAPSHOT_CHAIN_DEPTH_SQL = """
WITH RECURSIVE p AS (
    SELECT snapshot_id AS id, parent_id AS parent FROM snapshot_log
    WHERE parent_id IN (SELECT snapshot_id FROM snapshot_log)
), walk(id, anc, depth) AS (
    SELECT snapshot_id, snapshot_id, 0 FROM snapshot_log
    UNION ALL
    SELECT w.id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.id = w.anc
)
SELECT id AS snapshot_id, CAST(max(depth) AS BIGINT) AS depth, arg_max(anc, depth) AS root_id FROM walk GROUP BY id"""

LATEST_LOAD_SQL = """
WITH names AS (SELECT DISTINCT table_name FROM snapshot_log UNION SELECT 'intel.missing'),
r AS (SELECT table_name, snapshot_id, committed_at,
             row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rn
      FROM snapshot_log)
SELECT n.table_name, r.snapshot_id, r.committed_at AT TIME ZONE 'UTC' AS committed_at
FROM names n LEFT JOIN r ON r.table_name = n.table_name AND r.rn = 1"""
