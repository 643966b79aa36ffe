"""Quality checks of the feed tables: values that loads or analyses cannot use.

All checks of a table run in one scan. Failing rows go to a side table with the
check's name, a row that fails two checks twice; the counts are observed while
they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.shapes import json_text_to_string_array
from feedlake.functions.times import epoch_to_timestamp, parse_date, parse_timestamp
from feedlake.plans import sqlparts as _s
from feedlake.plans.vulns import severity_band
from feedlake.session import read_table, work_dir

REPORT_SCHEMA = "table_name string, check_name string, n_rows bigint, n_failed bigint"


def run_checks(rows: DataFrame, table_name: str, checks: dict[str, Column], failures: str) -> list[tuple[str, str, int, int]]:
    """Check every row, append the failing ones to the side table ``failures``, and return one report row per check.

    A check is a condition that holds for failing rows; NULL counts as passed.
    The side table has ``table_name, check_name`` and ``row``, the row as JSON.
    """
    counts = Observation()
    failed = F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in checks.items())))
    marked = rows.select(F.to_json(F.struct(*rows.columns)).alias("row"), failed.alias("failed"))
    measures = [F.count_if(F.array_contains("failed", name)).alias(name) for name in checks]
    observed = marked.observe(counts, F.count(F.lit(1)).alias("n_rows"), *measures)
    bad_rows = observed.where(F.size("failed") > 0).select(F.lit(table_name).alias("table_name"), F.explode("failed").alias("check_name"), "row")
    bad_rows.write.mode("append").parquet(failures)
    return [(table_name, name, counts.get["n_rows"], counts.get[name]) for name in checks]


def _unreadable(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def feed_checks(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """For each feed table its rows, with what the checks need joined, and its checks."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", F.lit(True).alias("known_file")).distinct()
    event = lambda name: F.col("Event")[name]
    ids = read_table(spark, tables_dir, "stix_objects").select("id").distinct()
    end = lambda ref: ids.select(F.col("id").alias(ref), F.lit(True).alias(f"known_{ref}"))
    checks = {
        "threat_events": {
            "damaged": F.col("junk").isNotNull(),
            "bad_date": _unreadable(event("date"), parse_date(event("date"))),
            "bad_timestamp": _unreadable(event("timestamp"), epoch_to_timestamp(event("timestamp"))),
            "count_mismatch": F.coalesce(event("attribute_count"), F.lit(0)) != F.coalesce(F.size(event("Attribute")), F.lit(0)),
        },
        "scanner_noise": {"damaged": F.col("junk").isNotNull()},
        "benign_services": {"bad_scan_time": _unreadable(F.col("scan_time"), parse_timestamp("scan_time", assume_utc=True))},
        "vulnerabilities": {"bad_tags": _unreadable(F.col("cveTags_json"), json_text_to_string_array(F.col("cveTags_json")))},
        "stix_objects": {"dangling_ref": (F.col("type") == "relationship") & (F.col("known_source_ref").isNull() | F.col("known_target_ref").isNull())},
        "advisories": {"bad_severity": _unreadable(F.col("severity"), severity_band(F.col("severity"), F.col("severity_scale")))},
    }
    found = {}
    for name, own in checks.items():
        rows = read_table(spark, tables_dir, name).join(files, "file_id", "left")
        if name == "stix_objects":
            rows = rows.join(end("source_ref"), "source_ref", "left").join(end("target_ref"), "target_ref", "left")
        found[name] = (rows, own | {"unknown_file": F.col("known_file").isNull()})
    return found


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and failures of every check of every feed table; checks without failures are listed too."""
    failures = work_dir(spark, "failed-rows")
    report = [row for name, (rows, checks) in feed_checks(spark, tables_dir).items() for row in run_checks(rows, name, checks, failures)]
    return spark.createDataFrame(report, REPORT_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TAGS = "TRY_CAST(cveTags_json AS JSON)"
_TAG_TEXT = f"TRY_CAST(CASE WHEN json_type({_TAGS}) = 'VARCHAR' THEN json_extract_string({_TAGS}, '$') ELSE cveTags_json END AS JSON)"
_CHECKS = {
    "threat_events": {
        "damaged": "junk IS NOT NULL",
        "bad_date": f"Event.date IS NOT NULL AND {_s.parse_date('Event.date')} IS NULL",
        "bad_timestamp": f"Event.timestamp IS NOT NULL AND {_s.epoch_seconds('Event.timestamp')} IS NULL",
        "count_mismatch": "coalesce(Event.attribute_count, 0) != coalesce(len(Event.Attribute), 0)",
    },
    "scanner_noise": {"damaged": "junk IS NOT NULL"},
    "benign_services": {"bad_scan_time": f"scan_time IS NOT NULL AND {_s.parse_ts_utc('scan_time')} IS NULL"},
    "vulnerabilities": {"bad_tags": f"cveTags_json IS NOT NULL AND coalesce(json_type({_TAG_TEXT}), '') != 'ARRAY'"},
    "stix_objects": {
        "dangling_ref": "type = 'relationship' AND (NOT EXISTS (SELECT 1 FROM stix_objects o WHERE o.id = t.source_ref) "
        "OR NOT EXISTS (SELECT 1 FROM stix_objects o WHERE o.id = t.target_ref))"
    },
    "advisories": {
        "bad_severity": "severity IS NOT NULL AND severity_scale = 'cvss' AND NOT regexp_matches(trim(severity), '^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$')"
    },
}
FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER (WHERE {bad}) AS n_failed FROM {table} t"
    for table, own in _CHECKS.items()
    for name, bad in (own | {"unknown_file": "NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.file_id = t.file_id)"}).items()
)
