"""Analytics over internet-scanner observations (the largest feed).

One address can hold a large share of all rows, so every job aggregates per
address (or per address and hour) before any join or window: the hot address
becomes one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.folders import folder_day, folder_hour
from feedlake.functions.text import ip_norm
from feedlake.functions.times import parse_date
from feedlake.plans.events import benign_providers
from feedlake.plans import sqlparts as _s
from feedlake.session import read_table


def noise_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner rows that are records (damaged lines left out), with ``ip_norm``."""
    noise = read_table(spark, tables_dir, "scanner_noise").where(F.col("junk").isNull())
    return noise.withColumn("ip_norm", ip_norm("ip"))


def noise_with_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner records with their file's folder day and hour."""
    files = read_table(spark, tables_dir, "landing_files").select(
        "file_id", folder_day("path").alias("day"), folder_hour("path").alias("hour")
    )
    return noise_rows(spark, tables_dir).join(files, "file_id")


def noise_top_scanners(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` addresses with the most observations, ties by address."""
    per_ip = noise_with_folders(spark, tables_dir).groupBy(F.col("ip_norm").alias("ip")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("hour").alias("n_hours")
    )
    top = per_ip.orderBy(F.desc("n_rows"), F.asc("ip")).limit(n)
    # The ranking window runs over the n rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("ip"))).cast("int").alias("rank"), "ip", "n_rows", "n_hours"
    )


def noise_port_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scanned port and protocol: distinct addresses, elements and distinct malicious addresses."""
    scans = noise_rows(spark, tables_dir).select(
        "ip_norm", "classification", F.explode("raw_data.scan").alias("s")
    )
    # An address counts once per port, however often it came.
    per_ip = scans.groupBy(F.col("s.port").alias("port"), F.col("s.protocol").alias("protocol"), "ip_norm").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("classification") == "malicious").alias("malicious")
    )
    return per_ip.groupBy("port", "protocol").agg(
        F.count("ip_norm").alias("n_ips"),
        F.sum("n").alias("n_elements"),
        F.count_if(F.col("malicious") & F.col("ip_norm").isNotNull()).alias("n_malicious_ips"),
    )


def noise_country_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner addresses and rows by country and classification."""
    return noise_rows(spark, tables_dir).groupBy(
        F.col("metadata.country_code").alias("country_code"), "classification"
    ).agg(
        F.countDistinct("ip_norm").alias("n_ips"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("metadata.tor")).alias("n_tor_rows"),
    )


_MASK = r"^[01]{24}$"


def noise_temporal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct addresses active at each hour of day, from the 24-character activity masks."""
    masks = noise_rows(spark, tables_dir).select("ip_norm", F.col("raw_data.temporal_data").alias("m")).where(
        F.col("m").rlike(_MASK)
    )
    # Repeated (address, mask) pairs are counted once before the 24-way expansion.
    pairs = masks.groupBy("ip_norm", "m").agg(F.count(F.lit(1)).alias("c"))
    hours = pairs.select("ip_norm", "c", F.posexplode(F.split("m", "")).alias("hour", "bit")).where(F.col("bit") == "1")
    active = hours.groupBy("hour").agg(F.sum("c").alias("n_rows"), F.countDistinct("ip_norm").alias("n_ips"))
    all_hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return all_hours.join(active, "hour", "left").select(
        "hour", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.coalesce("n_ips", F.lit(0)).cast("long").alias("n_ips")
    )


def noise_late_records(spark: SparkSession, tables_dir: str, late_days: int = 2) -> DataFrame:
    """Per folder day: records whose last activity day is more than ``late_days`` before the folder."""
    rows = noise_with_folders(spark, tables_dir).where(F.col("day").isNotNull())
    late = parse_date("last_seen") < F.date_sub("day", late_days)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late")
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def noise_web_paths_top(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` web paths probed by the most distinct addresses."""
    paths = noise_rows(spark, tables_dir).select("ip_norm", F.explode("raw_data.web.paths").alias("path"))
    per_path = paths.groupBy("path").agg(F.countDistinct("ip_norm").alias("n_ips"), F.count(F.lit(1)).alias("n_rows"))
    order = [F.desc("n_ips"), F.desc("n_rows"), F.asc("path")]
    top = per_path.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "n_ips", "n_rows")


def noise_ip_sessions(spark: SparkSession, tables_dir: str, gap_hours: int = 2) -> DataFrame:
    """Sessions of each address: runs of observation hours no more than ``gap_hours`` apart.

    Rows are first reduced to distinct (address, hour) pairs, so the window
    per address sees at most one row per hour of the span.
    """
    hours = noise_with_folders(spark, tables_dir).where(F.col("hour").isNotNull()).groupBy(
        F.col("ip_norm").alias("ip"), "hour"
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("ip").orderBy("hour")
    gap = F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(w))
    starts = hours.withColumn("new", F.when(gap.isNull() | (gap > gap_hours * 3600), 1).otherwise(0))
    sessions = starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return sessions.groupBy("ip", "sid").agg(
        F.min("hour").alias("session_start"),
        F.max("hour").alias("session_end"),
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("n").alias("n_rows"),
    ).drop("sid")


def noise_benign_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses scanners call malicious while the benign-service list vouches for them."""
    noise = noise_rows(spark, tables_dir).groupBy(F.col("ip_norm").alias("ip")).agg(
        F.count_if(F.col("classification") == "malicious").alias("malicious_rows"),
        F.count(F.lit(1)).alias("scanner_rows"),
    ).where(F.col("malicious_rows") > 0)
    prov = benign_providers(read_table(spark, tables_dir, "benign_services"))
    return noise.join(prov, "ip").select("ip", "malicious_rows", "scanner_rows", "providers")


def noise_distinct_ips_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per folder day (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = noise_with_folders(spark, tables_dir).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("ip_norm", rsd).cast("double").alias("est_ips"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NOISE_FOLDERS = f"""
WITH n AS (
    SELECT s.*, {_s.ip_norm('s.ip')} AS ip_norm, {_s.folder_day('f.path')} AS day, {_s.folder_hour('f.path')} AS hour
    FROM scanner_noise s JOIN landing_files f USING (file_id) WHERE s.junk IS NULL
)"""

NOISE_TOP_SCANNERS_SQL = _NOISE_FOLDERS + """,
g AS (SELECT ip_norm AS ip, count(*) AS n_rows, count(DISTINCT hour) AS n_hours FROM n GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, ip ASC NULLS FIRST) AS INTEGER) AS rank, ip, n_rows, n_hours
FROM g ORDER BY n_rows DESC, ip ASC NULLS FIRST LIMIT 10"""

NOISE_PORT_POPULARITY_SQL = f"""
WITH s AS (SELECT {_s.ip_norm('ip')} AS ip, classification, unnest(raw_data.scan) AS sc FROM scanner_noise WHERE junk IS NULL)
SELECT sc.port AS port, sc.protocol AS protocol, count(DISTINCT ip) AS n_ips, count(*) AS n_elements,
       count(DISTINCT ip) FILTER (WHERE classification = 'malicious') AS n_malicious_ips
FROM s GROUP BY ALL"""

NOISE_COUNTRY_CLASSIFICATION_SQL = f"""
SELECT metadata.country_code AS country_code, classification, count(DISTINCT {_s.ip_norm('ip')}) AS n_ips,
       count(*) AS n_rows, count(*) FILTER (WHERE metadata.tor) AS n_tor_rows
FROM scanner_noise WHERE junk IS NULL GROUP BY ALL"""

NOISE_TEMPORAL_ACTIVITY_SQL = f"""
WITH m AS (SELECT {_s.ip_norm('ip')} AS ip, raw_data.temporal_data AS m FROM scanner_noise
           WHERE junk IS NULL AND regexp_matches(raw_data.temporal_data, '^[01]{{24}}$')),
h AS (SELECT ip, CAST(g.range AS INTEGER) AS hour FROM m, range(24) g WHERE substr(m, CAST(g.range AS INTEGER) + 1, 1) = '1'),
x AS (SELECT hour, count(*) AS n_rows, count(DISTINCT ip) AS n_ips FROM h GROUP BY hour)
SELECT hours.hour, coalesce(x.n_rows, 0) AS n_rows, coalesce(x.n_ips, 0) AS n_ips
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) hours LEFT JOIN x USING (hour)"""

NOISE_LATE_RECORDS_SQL = _NOISE_FOLDERS + f"""
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE {_s.parse_date('last_seen')} < day - 2) AS n_late,
       CAST(count(*) FILTER (WHERE {_s.parse_date('last_seen')} < day - 2) AS DOUBLE) / count(*) AS late_share
FROM n WHERE day IS NOT NULL GROUP BY day"""

NOISE_WEB_PATHS_TOP_SQL = f"""
WITH p AS (SELECT {_s.ip_norm('ip')} AS ip, unnest(raw_data.web.paths) AS path FROM scanner_noise WHERE junk IS NULL),
g AS (SELECT path, count(DISTINCT ip) AS n_ips, count(*) AS n_rows FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY n_ips DESC, n_rows DESC, path ASC NULLS FIRST) AS INTEGER) AS rank, path, n_ips, n_rows
FROM g ORDER BY n_ips DESC, n_rows DESC, path ASC NULLS FIRST LIMIT 20"""

NOISE_IP_SESSIONS_SQL = _NOISE_FOLDERS + """,
h AS (SELECT ip_norm AS ip, hour, count(*) AS c FROM n WHERE hour IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(hour) OVER w IS NULL OR hour - lag(hour) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS new
      FROM h WINDOW w AS (PARTITION BY ip ORDER BY hour)),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY hour ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(hour) AS session_start, max(hour) AS session_end, count(*) AS n_hours, CAST(sum(c) AS BIGINT) AS n_rows
FROM s GROUP BY ip, sid"""

NOISE_BENIGN_CONFLICTS_SQL = f"""
WITH nz AS (SELECT {_s.ip_norm('ip')} AS ip, count(*) FILTER (WHERE classification = 'malicious') AS malicious_rows,
                   count(*) AS scanner_rows
            FROM scanner_noise WHERE junk IS NULL GROUP BY 1),
b AS (SELECT {_s.ip_norm('ip')} AS ip, list_sort(list_distinct(list(lower(trim(name))))) AS providers
      FROM benign_services GROUP BY 1)
SELECT ip, malicious_rows, scanner_rows, providers FROM nz JOIN b USING (ip) WHERE malicious_rows > 0"""
