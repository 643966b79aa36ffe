"""Analytics over the threat-event feeds (event envelopes with attribute lists).

The current state of an event is its newest version (see
:func:`current_events`); most indicator analytics run on the flattened
attributes of current events. Every job is a pure DataFrame plan over the feed
tables; functions named after a job take ``(spark, tables_dir)``, the others
take DataFrames so they can run on any source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.folders import folder_day
from feedlake.functions.text import IP_TYPES, ip_norm, value_norm
from feedlake.functions.times import delay_seconds, epoch_to_timestamp, parse_date, parse_timestamp
from feedlake.operators.quantiles import nearest_rank_quantiles
from feedlake.operators.versions import BEST, current_versions, latest_by_key, version_partials
from feedlake.plans import sqlparts as _s
from feedlake.session import read_table, work_dir
from feedlake.sinks.merged import MergeTable

# ---------------------------------------------------------------- current state

# Version ranking: newest timestamp, later file, greater path, more attributes,
# greater title, greater attribute values one by one, and last the greater event
# field by field, so the choice never depends on row order.
_EVENT_ORDER = ["version_ts", "modified_at", "path", "n_attributes", "info", "attr_key"]


def event_rows(events: DataFrame, files: DataFrame, lists: bool = True) -> DataFrame:
    """Event rows with a non-null id, their file's path, feed and arrival time, and ranking columns.

    Without ``lists``, ``event`` holds only the fields before ``Attribute``:
    they decide among themselves which event is greater.
    """
    fields = events.schema["Event"].dataType.names
    head = fields if lists or "Attribute" not in fields else fields[: fields.index("Attribute")]
    ev = events.where(F.col("Event.id").isNotNull()).select(
        F.col("Event.id").alias("event_id"),
        epoch_to_timestamp(F.col("Event.timestamp")).alias("version_ts"),
        F.coalesce(F.size("Event.Attribute"), F.lit(0)).cast("long").alias("n_attributes"),
        F.col("Event.info").alias("info"),
        F.col("Event.Attribute.value").alias("attr_key"),
        F.col("Event").alias("event") if head == fields else F.struct(*(F.col(f"Event.`{f}`").alias(f) for f in head)).alias("event"),
        "file_id",
    )
    return ev.join(files.select("file_id", "path", "feed", "modified_at"), "file_id")


def event_partials(events: DataFrame, files: DataFrame, lists: bool = True, source: str | Column = "path") -> DataFrame:
    """Per (event id, file, or another ``source``): its newest version of the event and its row count."""
    rows = event_rows(events, files, lists)
    return version_partials(rows, "event_id", _EVENT_ORDER, ["feed", "event"], source=source)


def current_events(events: DataFrame, files: DataFrame, lists: bool = True) -> DataFrame:
    """One row per event id: its newest version and how many rows carried the id.

    Versions rank by ``Event.timestamp`` (epoch seconds; unreadable ranks
    lowest), then later file arrival, greater path, more attributes, greater
    title. Columns: event_id, version_ts, path, feed, org_name, info,
    n_attributes, n_rows, event (the kept ``Event`` struct; without ``lists``
    only its fields before ``Attribute``, which saves reading the lists).
    """
    # One shuffle: newest version and row count per id, combined map-side.
    return _event_columns(latest_by_key(event_rows(events, files, lists), "event_id", _EVENT_ORDER, ["feed", "event"], count_name="n_rows"))


def _event_columns(cur: DataFrame) -> DataFrame:
    b = F.col(BEST)
    return cur.select(
        "event_id",
        b["version_ts"].alias("version_ts"),
        b["path"].alias("path"),
        b["feed"].alias("feed"),
        b["event"]["Orgc"]["name"].alias("org_name"),
        b["info"].alias("info"),
        b["n_attributes"].alias("n_attributes"),
        F.col("n_rows").cast("long").alias("n_rows"),
        b["event"].alias("event"),
    )


def event_table(spark: SparkSession, location: str) -> MergeTable:
    """The stored current state of events; merge :func:`event_partials` of new files into it."""
    return MergeTable(spark, location, ["event_id", "path"])


def stored_events(table: MergeTable) -> DataFrame:
    """One row per event id of a stored state: its newest version and how many rows carried the id."""
    now = _event_columns(current_versions(table.read(), "event_id"))
    return now.select("event_id", "version_ts", "path", "org_name", "info", "n_attributes", "n_rows")


def upsert_current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all events into a current-state table and return it: the newest version per event id."""
    table = event_table(spark, work_dir(spark, "current-events"))
    events, files = read_table(spark, tables_dir, "threat_events"), read_table(spark, tables_dir, "landing_files")
    table.merge(event_partials(events, files, lists=False), "threat_events")
    return stored_events(table)


def attributes_flat(current: DataFrame) -> DataFrame:
    """One row per attribute element of each current event, with its normalised value."""
    a = current.select(
        "event_id", "version_ts", "feed", "org_name", F.explode("event.Attribute").alias("a")
    )
    return a.select(
        "event_id",
        "version_ts",
        "feed",
        "org_name",
        F.col("a.type").alias("attr_type"),
        F.col("a.category").alias("category"),
        value_norm(F.col("a.type"), F.col("a.value")).alias("value_norm"),
        F.col("a.to_ids").alias("to_ids"),
    )


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_events(read_table(spark, tables_dir, "threat_events"), read_table(spark, tables_dir, "landing_files"))
    return attributes_flat(cur)


def event_attributes_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes of current events, one row per element, for indicator analytics."""
    return _flat(spark, tables_dir).drop("org_name")


# ---------------------------------------------------------------- daily counts


def daily_event_counts_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, rows and attribute elements per creation day and reporting organisation."""
    ev = read_table(spark, tables_dir, "threat_events").where(F.col("Event").isNotNull())
    return ev.groupBy(
        parse_date(F.col("Event.date")).alias("day"), F.col("Event.Orgc.name").alias("org_name")
    ).agg(
        F.countDistinct("Event.id").alias("n_events"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.size("Event.Attribute"), F.lit(0))).cast("long").alias("n_attributes"),
    )


def attribute_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute elements, distinct values and events per feed, folder day and attribute type, every row as delivered."""
    ev = read_table(spark, tables_dir, "threat_events")
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "feed", folder_day("path").alias("day"))
    a = ev.select("file_id", F.col("Event.id").alias("event_id"), F.explode("Event.Attribute").alias("a"))
    a = a.join(files, "file_id")
    return a.groupBy("feed", "day", F.col("a.type").alias("attr_type")).agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.countDistinct(value_norm(F.col("a.type"), F.col("a.value"))).alias("n_values"),
        F.countDistinct("event_id").alias("n_events"),
    )


# ---------------------------------------------------------------- indicators


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct indicators of current events: first/last seen, events and organisations reporting each."""
    flat = _flat(spark, tables_dir).where(F.col("value_norm").isNotNull())
    seen = lambda first, last: (F.min(first).alias("first_seen"), F.max(last).alias("last_seen"), F.bool_or("to_ids").alias("to_ids"))
    # An event has one organisation, so events can be counted per organisation first.
    per_event = flat.groupBy("attr_type", "value_norm", "org_name", "event_id").agg(*seen("version_ts", "version_ts"))
    per_org = per_event.groupBy("attr_type", "value_norm", "org_name").agg(F.count(F.lit(1)).alias("n"), *seen("first_seen", "last_seen"))
    return per_org.groupBy("attr_type", "value_norm").agg(*seen("first_seen", "last_seen"), F.sum("n").alias("n_events"), F.count("org_name").alias("n_orgs")).select(
        "attr_type", "value_norm", "first_seen", "last_seen", "n_events", "n_orgs", F.coalesce("to_ids", F.lit(False)).alias("to_ids")
    )


def indicator_new_per_day_rolling(
    spark: SparkSession, tables_dir: str, first: str = "2024-10-01", last: str = "2024-12-31"
) -> DataFrame:
    """Indicators first delivered on each day of a range, with a trailing seven-day sum."""
    ev = read_table(spark, tables_dir, "threat_events")
    files = read_table(spark, tables_dir, "landing_files").select("file_id", folder_day("path").alias("day"))
    a = ev.select("file_id", F.explode("Event.Attribute").alias("a")).join(files, "file_id").where(F.col("day").isNotNull())
    a = a.select("day", F.col("a.type").alias("attr_type"), value_norm(F.col("a.type"), F.col("a.value")).alias("v"))
    first_days = a.where(F.col("v").isNotNull()).groupBy("attr_type", "v").agg(F.min("day").alias("day"))
    n_new = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    )
    out = days.join(n_new, "day", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
    # The calendar is a bounded range of days, so one ordered window over it is small.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return out.withColumn("rolling_7d", F.sum("n_new").over(w).cast("long")).orderBy("day")


def _ip_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flat(spark, tables_dir).where(F.col("attr_type").isin(*IP_TYPES))


def _noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scanner_noise").where(F.col("junk").isNull())


def indicator_noise_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP indicators of current events enriched with scanner-noise sightings of the same address."""
    ind = _ip_indicators(spark, tables_dir).groupBy(F.col("value_norm").alias("ip")).agg(
        F.countDistinct("event_id").alias("n_events")
    )
    noise = _noise(spark, tables_dir).groupBy(ip_norm("ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("noise_rows"),
        F.count_if(F.col("classification") == "malicious").alias("n_malicious"),
        F.min(parse_date("last_seen")).alias("first_day"),
        F.max(parse_date("last_seen")).alias("last_day"),
    )
    return ind.join(noise, "ip").select("ip", "n_events", "noise_rows", "n_malicious", "first_day", "last_day")


def benign_providers(benign: DataFrame) -> DataFrame:
    """Per benign address: the sorted distinct providers ever listed for it."""
    return benign.groupBy(ip_norm("ip").alias("ip")).agg(
        F.sort_array(F.collect_set(F.lower(F.trim("name")))).alias("providers")
    )


def indicator_benign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP indicators that belong to known benign services, for false-positive suppression."""
    per_event = _ip_indicators(spark, tables_dir).groupBy(F.col("value_norm").alias("ip"), "event_id").agg(F.bool_or("to_ids").alias("to_ids"))
    ind = per_event.groupBy("ip").agg(F.count(F.lit(1)).alias("n_events"), F.count_if("to_ids").alias("to_ids_events"))
    prov = benign_providers(read_table(spark, tables_dir, "benign_services"))
    return ind.join(prov, "ip").select("ip", "n_events", "providers", "to_ids_events")


# Indicator kinds a blocklist exports, by attribute type.
BLOCKLIST_KINDS = {
    "ip-src": "ip",
    "ip-dst": "ip",
    "domain": "domain",
    "hostname": "domain",
    "url": "url",
    "md5": "hash",
    "sha256": "hash",
}


def blocklist_kind(attr_type: Column) -> Column:
    """The kind of blocklist entry an attribute type makes, NULL for types that are not exported."""
    kind = F.lit(None).cast("string")
    for t, k in BLOCKLIST_KINDS.items():
        kind = F.when(attr_type == t, F.lit(k)).otherwise(kind)
    return kind


def blocklist_export(spark: SparkSession, tables_dir: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Actionable indicators of recent current events, minus addresses of known benign services.

    ``since`` is a UTC date-time; versions from then on count.
    """
    flat = (
        _flat(spark, tables_dir)
        .where(F.col("to_ids") & (F.col("version_ts") >= parse_timestamp(F.lit(since), assume_utc=True)))
        .withColumn("kind", blocklist_kind(F.col("attr_type")))
        .where(F.col("kind").isNotNull())
    )
    benign = read_table(spark, tables_dir, "benign_services").select(ip_norm("ip").alias("ip")).distinct()
    kept = flat.join(benign, (F.col("kind") == "ip") & (F.col("value_norm") == F.col("ip")), "left_anti")
    return kept.groupBy("kind", "value_norm").agg(
        F.countDistinct("event_id").alias("n_events"), F.max("version_ts").alias("last_seen")
    )


def tag_usage_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events per organisation and tag, tag case folded."""
    cur = current_events(read_table(spark, tables_dir, "threat_events"), read_table(spark, tables_dir, "landing_files"))
    tags = cur.select("event_id", "org_name", F.explode("event.Tag").alias("t")).select(
        "event_id", "org_name", F.lower(F.trim("t.name")).alias("tag")
    )
    return tags.where(F.col("tag").isNotNull()).groupBy("org_name", "tag").agg(F.countDistinct("event_id").alias("n_events"))


# ---------------------------------------------------------------- publication delay


def _delays(df: DataFrame) -> DataFrame:
    """Whole seconds from an event version's timestamp to its publication; unpublished and unreadable left out."""
    ts = epoch_to_timestamp(F.col("event.timestamp"))
    pub = epoch_to_timestamp(F.col("event.publish_timestamp"))
    unpublished = F.trim(F.col("event.publish_timestamp")) == "0"
    return df.withColumn("delay", F.when(~unpublished, delay_seconds(ts, pub))).where(F.col("delay").isNotNull())


def event_publication_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation: how long current event versions took from their timestamp to publication."""
    cur = current_events(read_table(spark, tables_dir, "threat_events"), read_table(spark, tables_dir, "landing_files"), lists=False)
    d = _delays(cur).select("org_name", "delay")
    q = nearest_rank_quantiles(d, "org_name", "delay", {"p50": 0.5, "p90": 0.9})
    return q.select(
        "org_name", F.col("n").cast("long").alias("n_events"), F.col("p50").cast("long"), F.col("p90").cast("long"),
        F.col("max_delay").cast("long").alias("max_delay"),
    )


def event_delay_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of publication delay per feed, every row as delivered.

    ``percentile_approx`` keeps a bounded sketch per group and task, so the
    rank error is about 1/accuracy of the group size whatever its size.
    """
    ev = read_table(spark, tables_dir, "threat_events").where(F.col("Event").isNotNull())
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "feed")
    d = _delays(ev.select("file_id", F.col("Event").alias("event"))).join(files, "file_id")
    qs = [0.5, 0.9, 0.99]
    agg = d.groupBy("feed").agg(F.percentile_approx("delay", qs, accuracy).alias("p"))
    return agg.select(
        "feed",
        F.posexplode(F.col("p")).alias("i", "delay_seconds"),
    ).select(
        "feed", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("delay_seconds").cast("double")
    )


# ---------------------------------------------------------------- clusters


def event_indicator_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events linked, directly or through chains, by shared indicator values.

    Events and indicators form a bipartite graph (event - indicator it
    carries), so shared values link events without ever listing event pairs.
    Indicators carried by a single event link nothing and are dropped first.
    """
    from feedlake.operators.graph import connected_components, with_component_size
    from feedlake.session import checkpoint_dir

    checkpoint_dir(spark)
    ev = read_table(spark, tables_dir, "threat_events").where(F.col("Event.id").isNotNull())
    ids = ev.select(F.col("Event.id").alias("event_id")).distinct()
    a = ev.select(F.col("Event.id").alias("event_id"), F.explode("Event.Attribute").alias("a")).select(
        "event_id", F.col("a.type").alias("t"), value_norm(F.col("a.type"), F.col("a.value")).alias("v")
    ).where(F.col("v").isNotNull() & F.col("t").isNotNull()).distinct().checkpoint()
    shared = a.groupBy("t", "v").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    # Node ids: events sort before indicators ("0" < "1"), so a component's
    # smallest node is its smallest event id (event ids have equal length).
    ind_id = F.concat(F.lit("1"), F.col("t"), F.lit("\u0000"), F.col("v"))
    # The (event, indicator) pairs are written once to the checkpoint folder
    # and reused for the shared-indicator counts, the edges and the nodes.
    edges = a.join(shared.select("t", "v"), ["t", "v"]).select(
        F.concat(F.lit("0"), F.col("event_id")).alias("src"), ind_id.alias("dst")
    )
    nodes = ids.select(F.concat(F.lit("0"), F.col("event_id")).alias("id")).unionByName(
        edges.select(F.col("dst").alias("id")).distinct()
    )
    labels = connected_components(nodes, edges).where(F.col("id").startswith("0"))
    sized = with_component_size(labels)
    return sized.select(
        F.expr("substring(id, 2)").alias("event_id"),
        F.expr("substring(component, 2)").alias("cluster_id"),
        F.col("component_size").cast("long").alias("cluster_size"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_EVENTS_CTE = f"""
WITH ev AS (
    SELECT Event.id AS event_id, {_s.epoch_ts('Event.timestamp')} AS version_ts,
           {_s.utc('f.modified_at')} AS modified_at, f.path, f.feed,
           coalesce(len(Event.Attribute), 0) AS n_attributes, Event.info AS info,
           array_to_string(list_transform(Event.Attribute, lambda a: coalesce(a.value, '')), '|') AS attr_key, Event AS event
    FROM threat_events JOIN landing_files f USING (file_id)
    WHERE Event.id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY version_ts DESC NULLS LAST, modified_at DESC,
                                 path DESC, n_attributes DESC, info DESC NULLS LAST,
                                 attr_key DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY event_id) AS n_rows
    FROM ev
), cur AS (SELECT * FROM ranked WHERE rn = 1),
flat AS (
    SELECT event_id, version_ts, feed, org_name, x.type AS attr_type, x.category AS category,
           {_s.value_norm('x.type', 'x.value')} AS value_norm, x.to_ids AS to_ids
    FROM (SELECT event_id, version_ts, feed, event.Orgc.name AS org_name, unnest(event.Attribute) AS x FROM cur)
)"""

UPSERT_CURRENT_EVENTS_SQL = CURRENT_EVENTS_CTE + """
SELECT event_id, version_ts, path, event.Orgc.name AS org_name, info, CAST(n_attributes AS BIGINT) AS n_attributes,
       CAST(n_rows AS BIGINT) AS n_rows
FROM cur"""

EVENT_ATTRIBUTES_FLAT_SQL = CURRENT_EVENTS_CTE + """
SELECT event_id, version_ts, feed, attr_type, category, value_norm, to_ids FROM flat"""

DAILY_EVENT_COUNTS_BY_ORG_SQL = f"""
SELECT {_s.parse_date('Event.date')} AS day, Event.Orgc.name AS org_name,
       count(DISTINCT Event.id) AS n_events, count(*) AS n_rows,
       CAST(sum(coalesce(len(Event.Attribute), 0)) AS BIGINT) AS n_attributes
FROM threat_events WHERE Event IS NOT NULL GROUP BY ALL"""

ATTRIBUTE_TYPE_DAILY_COUNTS_SQL = f"""
WITH a AS (SELECT file_id, Event.id AS event_id, unnest(Event.Attribute) AS x FROM threat_events)
SELECT f.feed, {_s.folder_day('f.path')} AS day, x.type AS attr_type, count(*) AS n_elements,
       count(DISTINCT {_s.value_norm('x.type', 'x.value')}) AS n_values, count(DISTINCT event_id) AS n_events
FROM a JOIN landing_files f USING (file_id) GROUP BY ALL"""

INDICATOR_CATALOG_SQL = CURRENT_EVENTS_CTE + """
SELECT attr_type, value_norm, min(version_ts) AS first_seen, max(version_ts) AS last_seen,
       count(DISTINCT event_id) AS n_events, count(DISTINCT org_name) AS n_orgs,
       coalesce(bool_or(to_ids), false) AS to_ids
FROM flat WHERE value_norm IS NOT NULL GROUP BY ALL"""

INDICATOR_NEW_PER_DAY_ROLLING_SQL = f"""
WITH a AS (SELECT file_id, unnest(Event.Attribute) AS x FROM threat_events),
d AS (SELECT x.type AS t, {_s.value_norm('x.type', 'x.value')} AS v, {_s.folder_day('f.path')} AS day
      FROM a JOIN landing_files f USING (file_id)),
firsts AS (SELECT t, v, min(day) AS day FROM d WHERE day IS NOT NULL AND v IS NOT NULL GROUP BY t, v),
n AS (SELECT day, count(*) AS n_new FROM firsts GROUP BY day),
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-10-01', DATE '2025-01-01', INTERVAL 1 DAY))
SELECT cal.day, CAST(coalesce(n.n_new, 0) AS BIGINT) AS n_new,
       CAST(sum(coalesce(n.n_new, 0)) OVER (ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM cal LEFT JOIN n USING (day)"""

INDICATOR_NOISE_OVERLAP_SQL = CURRENT_EVENTS_CTE + f""",
ind AS (SELECT value_norm AS ip, count(DISTINCT event_id) AS n_events FROM flat
        WHERE attr_type IN ('ip-src', 'ip-dst') GROUP BY 1),
nz AS (SELECT {_s.ip_norm('ip')} AS ip, count(*) AS noise_rows,
              count(*) FILTER (WHERE classification = 'malicious') AS n_malicious,
              min({_s.parse_date('last_seen')}) AS first_day, max({_s.parse_date('last_seen')}) AS last_day
       FROM scanner_noise WHERE junk IS NULL GROUP BY 1)
SELECT ip, n_events, noise_rows, n_malicious, first_day, last_day FROM ind JOIN nz USING (ip)"""

INDICATOR_BENIGN_OVERLAP_SQL = CURRENT_EVENTS_CTE + f""",
ind AS (SELECT value_norm AS ip, count(DISTINCT event_id) AS n_events,
               count(DISTINCT CASE WHEN to_ids THEN event_id END) AS to_ids_events
        FROM flat WHERE attr_type IN ('ip-src', 'ip-dst') GROUP BY 1),
b AS (SELECT {_s.ip_norm('ip')} AS ip, list_sort(list_distinct(list(lower(trim(name))))) AS providers
      FROM benign_services GROUP BY 1)
SELECT ip, n_events, providers, to_ids_events FROM ind JOIN b USING (ip)"""

BLOCKLIST_EXPORT_SQL = CURRENT_EVENTS_CTE + f""",
k AS (SELECT *, CASE WHEN attr_type IN ('ip-src', 'ip-dst') THEN 'ip' WHEN attr_type IN ('domain', 'hostname') THEN 'domain'
                     WHEN attr_type = 'url' THEN 'url' WHEN attr_type IN ('md5', 'sha256') THEN 'hash' END AS kind
      FROM flat WHERE to_ids AND version_ts >= TIMESTAMP '2024-12-01 00:00:00')
SELECT kind, value_norm, count(DISTINCT event_id) AS n_events, max(version_ts) AS last_seen
FROM k
WHERE kind IS NOT NULL
  AND NOT (kind = 'ip' AND coalesce(value_norm IN (SELECT {_s.ip_norm('ip')} FROM benign_services WHERE ip IS NOT NULL), false))
GROUP BY ALL"""

TAG_USAGE_BY_ORG_SQL = CURRENT_EVENTS_CTE + """
SELECT org_name, lower(trim(tg.name)) AS tag, count(DISTINCT event_id) AS n_events
FROM (SELECT event_id, event.Orgc.name AS org_name, unnest(event.Tag) AS tg FROM cur)
WHERE tg.name IS NOT NULL GROUP BY ALL"""

EVENT_PUBLICATION_DELAY_SQL = CURRENT_EVENTS_CTE + f""",
d AS (SELECT event.Orgc.name AS org_name,
             {_s.epoch_seconds('event.publish_timestamp')} - {_s.epoch_seconds('event.timestamp')} AS delay
      FROM cur WHERE trim(event.publish_timestamp) <> '0'),
r AS (SELECT org_name, delay, row_number() OVER (PARTITION BY org_name ORDER BY delay) AS rk,
             count(*) OVER (PARTITION BY org_name) AS n
      FROM d WHERE delay IS NOT NULL)
SELECT org_name, CAST(max(n) AS BIGINT) AS n_events,
       min(delay) FILTER (WHERE rk >= ceil(n * 0.5)) AS p50,
       min(delay) FILTER (WHERE rk >= ceil(n * 0.9)) AS p90,
       max(delay) AS max_delay
FROM r GROUP BY org_name"""


def attribute_heavy_hitters(events: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Attribute values making up at least ``min_share`` of all delivered non-null attribute elements.

    One scan fills a frequent-items sketch per task, of bounded size whatever
    the number of values. Shares are at most ``4 / tracked`` too high.
    """
    values = events.select(F.explode("Event.Attribute").alias("a")).select(value_norm(F.col("a.type"), F.col("a.value")).alias("v")).where("v IS NOT NULL")
    # More values than this can't have the share.
    most = int(2 / min_share)
    top = values.agg(F.count(F.lit(1)).alias("total"), F.call_function("approx_top_k", F.col("v"), F.lit(most), F.lit(tracked)).alias("top"))
    shares = top.select("total", F.inline("top")).select(F.col("item").alias("value_norm"), (F.col("count") / F.col("total")).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def attribute_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute values that make up at least one percent of all delivered attribute elements."""
    return attribute_heavy_hitters(read_table(spark, tables_dir, "threat_events"))
