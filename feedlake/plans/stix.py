"""Analytics over STIX 2.x objects delivered in bundles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import value_norm
from feedlake.functions.times import parse_date, parse_timestamp
from feedlake.operators.versions import BEST, latest_by_key
from feedlake.plans import sqlparts as _s
from feedlake.plans.events import CURRENT_EVENTS_CTE, current_events
from feedlake.session import read_table, work_dir

# One comparison of a STIX pattern: [object-type:property = 'value'].
COMPARISON_PATTERN = r"\[([A-Za-z0-9_-]+):([^\]]+?)\s*=\s*'([^'\\]*+(?:\\.[^'\\]*+)*+)'\s*\]"


def latest_objects(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Newest version of each object id across bundles.

    Versions rank by ``modified`` read as an ISO UTC instant (unreadable
    lowest), then later file arrival, greater path, greater name.
    """
    rows = objects.withColumn("modified_ts", parse_timestamp("modified", assume_utc=True)).join(
        files.select("file_id", "path", "modified_at"), "file_id"
    )
    latest = latest_by_key(
        rows,
        "id",
        ["modified_ts", "modified_at", "path", "name"],
        ["type", "bundle_id", "relationship_type", "source_ref", "target_ref"],
        count_name="n_versions",
    )
    b = F.col(BEST)
    return latest.select(
        "id",
        b["type"].alias("type"),
        b["modified_ts"].alias("modified_ts"),
        b["name"].alias("name"),
        b["bundle_id"].alias("bundle_id"),
        "n_versions",
        b["relationship_type"].alias("relationship_type"),
        b["source_ref"].alias("source_ref"),
        b["target_ref"].alias("target_ref"),
    )


def stix_latest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each STIX object id."""
    latest = latest_objects(read_table(spark, tables_dir, "stix_objects"), read_table(spark, tables_dir, "landing_files"))
    return latest.select("id", "type", "modified_ts", "name", "bundle_id", "n_versions")


def stix_comparisons(indicators: DataFrame) -> DataFrame:
    """One row per comparison in ``pattern``: ``object_type, property, value`` beside the other columns."""
    group = lambda i, name: F.regexp_extract_all("pattern", F.lit(COMPARISON_PATTERN), i).alias(name)
    zipped = F.arrays_zip(group(1, "object_type"), group(2, "property"), group(3, "value"))
    return indicators.where(F.col("pattern").isNotNull()).select("*", F.inline(zipped)).drop("pattern")


def stix_indicator_observables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observable values named by indicator patterns, one distinct row per comparison."""
    return stix_comparisons(read_table(spark, tables_dir, "stix_objects").where("type = 'indicator'").select("id", "pattern")).distinct()


def stix_relationship_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationships (latest versions) resolved to typed, named endpoints, flagging dangling references."""
    latest = latest_objects(read_table(spark, tables_dir, "stix_objects"), read_table(spark, tables_dir, "landing_files"))
    rels = latest.where(F.col("type") == "relationship").select("id", "relationship_type", "source_ref", "target_ref")
    names = latest.select(F.col("id").alias("ref"), F.col("name"), F.lit(True).alias("known"))
    src = names.select(F.col("ref").alias("source_ref"), F.col("name").alias("source_name"), F.col("known").alias("src_known"))
    dst = names.select(F.col("ref").alias("target_ref"), F.col("name").alias("target_name"), F.col("known").alias("dst_known"))
    out = rels.join(src, "source_ref", "left").join(dst, "target_ref", "left")
    return out.select(
        "id",
        "relationship_type",
        "source_ref",
        "target_ref",
        F.substring_index("source_ref", "--", 1).alias("source_type"),
        F.substring_index("target_ref", "--", 1).alias("target_type"),
        "source_name",
        "target_name",
        (F.col("src_known").isNull() | F.col("dst_known").isNull()).alias("dangling"),
    )


def stix_object_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects grouped into connected clusters through their relationships, across bundles."""
    from feedlake.operators.graph import connected_components, with_component_size

    objs = read_table(spark, tables_dir, "stix_objects")
    rels = objs.where(F.col("type") == "relationship")
    nodes = (
        objs.where(F.col("type") != "relationship")
        .select("id")
        .unionByName(rels.select(F.col("source_ref").alias("id")))
        .unionByName(rels.select(F.col("target_ref").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    edges = rels.where(F.col("source_ref").isNotNull() & F.col("target_ref").isNotNull()).select(
        F.col("source_ref").alias("src"), F.col("target_ref").alias("dst")
    )
    labels = with_component_size(connected_components(nodes, edges))
    return labels.select("id", F.col("component").alias("cluster_id"), F.col("component_size").cast("long").alias("cluster_size"))


# ---------------------------------------------------------------- publishing indicators

# Name space (RFC 9562) of the ids that published indicators get.
INDICATOR_NAMESPACE = "5f0c1f6e-3b0a-4d53-9a6e-2c8f7d1e4b90"
# STIX object and property by attribute type; other types are not published.
PATTERN_PROPERTIES = {
    "ip-src": "ipv4-addr:value",
    "ip-dst": "ipv4-addr:value",
    "domain": "domain-name:value",
    "hostname": "domain-name:value",
    "url": "url:value",
    "md5": "file:hashes.MD5",
    "sha256": "file:hashes.'SHA-256'",
    "email-src": "email-addr:value",
}
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}
_BUNDLE_SCHEMA = (
    "objects array<struct<id:string,pattern:string,valid_from:timestamp,labels:array<string>,"
    "external_references:array<struct<external_id:string>>>>"
)


def name_uuid(name: Column, namespace: str = INDICATOR_NAMESPACE) -> Column:
    """The version 5 UUID of a name: the same for the same name in every run."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), name.cast("binary")))
    part = lambda start, length: F.substring(digest, start, length)
    variant = F.translate(part(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(part(1, 8), F.lit("-"), part(9, 4), F.lit("-5"), part(14, 3), F.lit("-"), variant, part(18, 3), F.lit("-"), part(21, 12))


def indicator_pattern(attr_type: Column, value: Column) -> Column:
    """The STIX pattern that matches an attribute's value; NULL for types that have none and for empty values."""
    subject = F.lit(None).cast("string")
    for t, p in PATTERN_PROPERTIES.items():
        subject = F.when(attr_type == t, F.lit(p)).otherwise(subject)
    subject = F.when(subject.startswith("ipv4") & value.contains(":"), F.lit("ipv6-addr:value")).otherwise(subject)
    quoted = F.regexp_replace(value, r"([\\'])", r"\\$1")
    return F.when(value != "", F.concat(F.lit("["), subject, F.lit(" = '"), quoted, F.lit("']")))


def indicator_bundles(current: DataFrame) -> DataFrame:
    """One STIX 2.1 bundle (JSON text, column ``value``) per current event that has indicators for detection.

    A bundle is built from its event's own row, without a shuffle. Events of
    unknown time are valid from 1970 on and labelled ``undated``.
    """
    pattern = lambda a: F.when(a["to_ids"], indicator_pattern(a["type"], value_norm(a["type"], a["value"])))
    patterns = F.array_distinct(F.filter(F.transform("event.Attribute", pattern), lambda p: p.isNotNull()))
    events = current.select("event_id", "version_ts", parse_date(F.col("event.date")).cast("timestamp").alias("day"), patterns.alias("patterns"))
    changed = F.coalesce("version_ts", F.timestamp_seconds(F.lit(0)))
    indicator = lambda p: F.struct(
        F.lit("indicator").alias("type"),
        F.lit("2.1").alias("spec_version"),
        # A pattern shows where it ends, so no two pairs of pattern and event share a name.
        F.concat(F.lit("indicator--"), name_uuid(F.concat(p, F.col("event_id")))).alias("id"),
        F.least("day", changed).alias("created"),
        changed.alias("modified"),
        changed.alias("valid_from"),
        p.alias("pattern"),
        F.lit("stix").alias("pattern_type"),
        F.when(F.col("version_ts").isNull(), F.array(F.lit("undated"))).alias("labels"),
        F.array(F.struct(F.lit("threat event").alias("source_name"), F.col("event_id").alias("external_id"))).alias("external_references"),
    )
    bundle = F.struct(
        F.lit("bundle").alias("type"),
        F.concat(F.lit("bundle--"), name_uuid(F.col("event_id"))).alias("id"),
        F.transform("patterns", indicator).alias("objects"),
    )
    return events.where(F.size("patterns") > 0).select(F.to_json(bundle, _TIMES).alias("value"))


def published_indicators(spark: SparkSession, location: str) -> DataFrame:
    """The indicators in published bundles: ``event_id, pattern, valid_from, indicator_id``."""
    objects = spark.read.schema(_BUNDLE_SCHEMA).options(**_TIMES).json(location).select(F.inline("objects"))
    return objects.select(
        F.col("external_references")[0]["external_id"].alias("event_id"),
        "pattern",
        F.when(F.col("labels").isNull(), F.col("valid_from")).alias("valid_from"),
        F.col("id").alias("indicator_id"),
    )


def stix_indicator_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the indicators of current events as STIX bundles, one a line, and list what the bundles hold."""
    location = work_dir(spark, "stix-indicators")
    current = current_events(read_table(spark, tables_dir, "threat_events"), read_table(spark, tables_dir, "landing_files"))
    indicator_bundles(current).write.text(location)
    return published_indicators(spark, location)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_OBJECTS_CTE = f"""
WITH o AS (
    SELECT s.*, {_s.parse_ts_utc('s.modified')} AS modified_ts, {_s.utc('f.modified_at')} AS fm, f.path
    FROM stix_objects s JOIN landing_files f USING (file_id)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_ts DESC NULLS LAST, fm DESC, path DESC, name DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY id) AS n_versions
    FROM o
), latest AS (SELECT * FROM r WHERE rn = 1)"""

STIX_LATEST_OBJECTS_SQL = LATEST_OBJECTS_CTE + """
SELECT id, type, modified_ts, name, bundle_id, CAST(n_versions AS BIGINT) AS n_versions FROM latest"""

STIX_INDICATOR_OBSERVABLES_SQL = """
WITH p AS (
    SELECT id,
           unnest(regexp_extract_all(pattern, '\\[([A-Za-z0-9_-]+):([^\\]]+?)\\s*=\\s*''((?:[^''\\\\]|\\\\.)*)''\\s*\\]', 1)) AS object_type,
           unnest(regexp_extract_all(pattern, '\\[([A-Za-z0-9_-]+):([^\\]]+?)\\s*=\\s*''((?:[^''\\\\]|\\\\.)*)''\\s*\\]', 2)) AS property,
           unnest(regexp_extract_all(pattern, '\\[([A-Za-z0-9_-]+):([^\\]]+?)\\s*=\\s*''((?:[^''\\\\]|\\\\.)*)''\\s*\\]', 3)) AS value
    FROM stix_objects WHERE type = 'indicator' AND pattern IS NOT NULL
)
SELECT DISTINCT id, object_type, property, value FROM p"""

STIX_RELATIONSHIP_EDGES_SQL = LATEST_OBJECTS_CTE + """
SELECT r.id, r.relationship_type, r.source_ref, r.target_ref,
       split_part(r.source_ref, '--', 1) AS source_type, split_part(r.target_ref, '--', 1) AS target_type,
       s.name AS source_name, t.name AS target_name, (s.id IS NULL OR t.id IS NULL) AS dangling
FROM latest r LEFT JOIN latest s ON s.id = r.source_ref LEFT JOIN latest t ON t.id = r.target_ref
WHERE r.type = 'relationship'"""


def bundle_objects(bundles: DataFrame) -> DataFrame:
    """One row per object of loaded STIX bundles (a bundle table holds one row per bundle file).

    Columns: ``bundle_id`` then the object keys the load inferred.
    """
    return bundles.select(F.col("id").alias("bundle_id"), F.explode("objects").alias("o")).select("bundle_id", "o.*")

STIX_INDICATOR_EXPORT_SQL = CURRENT_EVENTS_CTE + rf""",
v AS (SELECT event_id, version_ts, attr_type, value_norm, replace(replace(value_norm, '\', '\\'), '''', '\''') AS quoted
      FROM flat WHERE to_ids AND value_norm <> ''),
p AS (SELECT DISTINCT event_id, version_ts, '[' || CASE
             WHEN attr_type IN ('ip-src', 'ip-dst') THEN CASE WHEN contains(value_norm, ':') THEN 'ipv6-addr:value' ELSE 'ipv4-addr:value' END
             WHEN attr_type IN ('domain', 'hostname') THEN 'domain-name:value' WHEN attr_type = 'url' THEN 'url:value'
             WHEN attr_type = 'md5' THEN 'file:hashes.MD5' WHEN attr_type = 'sha256' THEN 'file:hashes.''SHA-256'''
             WHEN attr_type = 'email-src' THEN 'email-addr:value' END || ' = ''' || quoted || ''']' AS pattern
      FROM v),
h AS (SELECT *, sha1(unhex('{INDICATOR_NAMESPACE.replace("-", "")}') || encode(pattern || event_id)) AS d FROM p WHERE pattern IS NOT NULL)
SELECT event_id, pattern, version_ts AS valid_from,
       'indicator--' || d[1:8] || '-' || d[9:12] || '-5' || d[14:16] || '-' || translate(d[17], '0123456789abcdef', '89ab89ab89ab89ab')
       || d[18:20] || '-' || d[21:32] AS indicator_id
FROM h"""
