"""Analytics over the landing-file listing and the volume each feed delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.folders import folder_day, folder_end, folder_start
from feedlake.plans import sqlparts as _s
from feedlake.session import read_table
from feedlake.sources import manifest

# Feed tables and the landing roots whose files they hold.
FEED_TABLE_NAMES = ("threat_events", "scanner_noise", "benign_services", "vulnerabilities", "stix_objects", "advisories")


def file_arrival_lag(spark: SparkSession, tables_dir: str, min_lag_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``min_lag_hours`` after their folder period ended."""
    files = read_table(spark, tables_dir, "landing_files").where(folder_start("path").isNotNull())
    lag = (F.unix_micros("modified_at") - F.unix_micros(folder_end("path"))) / F.lit(3_600_000_000.0)
    return files.select(
        "path", "feed", folder_start("path").alias("folder_start"), "modified_at", lag.alias("lag_hours")
    ).where(F.col("lag_hours") > min_lag_hours)


def records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each landed file delivered, over every feed table (damaged lines and repeats included)."""
    ids = None
    for t in FEED_TABLE_NAMES:
        part = read_table(spark, tables_dir, t).select("file_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))


def feed_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, empty files, bytes and delivered records per feed root and folder day."""
    files = read_table(spark, tables_dir, "landing_files")
    per_file = files.join(records_per_file(spark, tables_dir), "file_id", "left")
    return per_file.groupBy("feed", folder_day("path").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("n_records"),
    )


def duplicate_counts(df: DataFrame, source: str = "file_id") -> DataFrame:
    """One row: rows, distinct rows ignoring ``source``, and repeats within one source.

    Rows are compared by a SHA-256 of their content, so only digests are
    shuffled: first counted per source, then over all sources.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in df.columns if c != source))
    # As JSON every field has its name, NULLs included, and times keep their microseconds.
    text = F.to_json(rest, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"})
    exact = df.groupBy(F.sha2(text, 256).alias("_content"), F.col(f"`{source}`")).agg(F.count(F.lit(1)).alias("_c"))
    by_content = exact.groupBy("_content").agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_k"))
    return by_content.agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        (F.sum("_c") - F.sum("_k")).cast("long").alias("n_in_file_repeats"),
    )


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated records per feed table: within a file and across the whole table."""
    out = None
    for t in FEED_TABLE_NAMES:
        part = duplicate_counts(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def list_landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing listing as a manifest (path plus size and arrival time)."""
    return read_table(spark, tables_dir, "landing_files").select(
        "path", F.col("size_bytes").alias("length"), F.col("modified_at").alias("modification_time")
    )


def select_period_paths(spark: SparkSession, tables_dir: str, root: str = "scanner_noise", period: str = "2024/11") -> DataFrame:
    """Paths of one period under a root, compared as whole segments."""
    return manifest.select_period(list_landing_paths(spark, tables_dir), root, period).select("path").distinct()


def select_catchup_folders(
    spark: SparkSession, tables_dir: str, root: str = "warning_network", start: str = "2024/11/14"
) -> DataFrame:
    """Date folders of a root at or after a start day or hour, with their file counts."""
    return manifest.catchup_folders(list_landing_paths(spark, tables_dir), root, start)


def filter_file_type_paths(spark: SparkSession, tables_dir: str, file_type: str = "json.gz") -> DataFrame:
    """Landing paths ending with ``.`` plus the type, case counting."""
    return manifest.filter_file_type(list_landing_paths(spark, tables_dir), file_type).select("path").distinct()


def feed_freshness(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per feed root: newest folder period, newest arrival, files, bytes and files that landed late."""
    files = read_table(spark, tables_dir, "landing_files")
    lag = (F.unix_micros("modified_at") - F.unix_micros(folder_end("path"))) / F.lit(3_600_000_000.0)
    return files.groupBy("feed").agg(
        F.max(folder_start("path")).alias("last_period"),
        F.max("modified_at").alias("last_arrival"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(lag > late_hours).alias("n_late_files"),
    )


def feed_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a feed root's first and last date folder on which no file landed: the days a catch-up must cover."""
    days = read_table(spark, tables_dir, "landing_files").select("feed", folder_day("path").alias("day")).where(
        F.col("day").isNotNull()
    )
    # One calendar row per feed and day of its span: bounded by the span, not by the data volume.
    span = days.groupBy("feed").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("feed", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(days.distinct(), ["feed", "day"], "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FILE_ARRIVAL_LAG_SQL = f"""
SELECT path, feed, folder_start, modified_at, lag_hours FROM (
    SELECT path, feed, {_s.folder_start('path')} AS folder_start, {_s.utc('modified_at')} AS modified_at,
           (epoch_us({_s.utc('modified_at')}) - epoch_us({_s.folder_start('path')}
               + CASE WHEN {_s.is_hour_folder('path')} THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END)) / 3600000000.0 AS lag_hours
    FROM landing_files
) WHERE folder_start IS NOT NULL AND lag_hours > 24"""

FEED_DAILY_VOLUME_SQL = f"""
WITH r AS (
    SELECT file_id, count(*) AS n FROM (
        SELECT file_id FROM threat_events UNION ALL SELECT file_id FROM scanner_noise
        UNION ALL SELECT file_id FROM benign_services UNION ALL SELECT file_id FROM vulnerabilities
        UNION ALL SELECT file_id FROM stix_objects UNION ALL SELECT file_id FROM advisories) GROUP BY file_id
)
SELECT feed, {_s.folder_day('path')} AS day, count(*) AS n_files, count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_records
FROM landing_files LEFT JOIN r USING (file_id) GROUP BY ALL"""


def _duplicates_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM {table})) AS n_distinct, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_in_file_repeats"
    )


DUPLICATE_RECORD_REPORT_SQL = "\nUNION ALL\n".join(_duplicates_sql(t) for t in FEED_TABLE_NAMES)

SELECT_PERIOD_SQL = """
SELECT DISTINCT path FROM landing_files
WHERE starts_with(path, 'scanner_noise/2024/11/') AND length(path) > length('scanner_noise/2024/11/')"""

SELECT_CATCHUP_SQL = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, {_s.folder_start('path')} AS period, count(*) AS n_files
FROM landing_files
WHERE split_part(path, '/', 1) = 'warning_network' AND {_s.folder_start('path')} >= TIMESTAMP '2024-11-14 00:00:00'
GROUP BY ALL"""

FILTER_FILE_TYPE_SQL = """
SELECT DISTINCT path FROM landing_files WHERE ends_with(path, '.json.gz')"""

FEED_FRESHNESS_SQL = f"""
SELECT feed, max({_s.folder_start('path')}) AS last_period, max({_s.utc('modified_at')}) AS last_arrival, count(*) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE (epoch_us({_s.utc('modified_at')}) - epoch_us({_s.folder_start('path')}
           + CASE WHEN {_s.is_hour_folder('path')} THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END)) / 3600000000.0 > 24) AS n_late_files
FROM landing_files GROUP BY feed"""

FEED_MISSING_DAYS_SQL = f"""
WITH f AS (SELECT DISTINCT feed, {_s.folder_day('path')} AS day FROM landing_files),
r AS (SELECT feed, min(day) AS lo, max(day) AS hi FROM f WHERE day IS NOT NULL GROUP BY feed),
cal AS (SELECT feed, CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT feed, day FROM cal WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.feed = cal.feed AND f.day = cal.day)"""
