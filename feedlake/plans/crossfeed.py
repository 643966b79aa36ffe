"""Analytics that bring several feeds together: surges, reporters, products and one indicator table.

Each source is first reduced to one row per key it contributes, so a value that
dominates a feed is one partial row per task before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.folders import folder_day
from feedlake.functions.text import IP_TYPES, cve_norm, ip_norm
from feedlake.functions.times import utc_wall_clock
from feedlake.operators.quantiles import nearest_rank_quantiles
from feedlake.plans import sqlparts as _s
from feedlake.plans.noise import noise_rows, noise_with_folders
from feedlake.plans.stix import STIX_INDICATOR_OBSERVABLES_SQL, stix_comparisons
from feedlake.plans.vulns import CURRENT_VULNERABILITIES_CTE, current_vulnerabilities
from feedlake.session import read_table


def noise_port_surges(spark: SparkSession, tables_dir: str, least: int = 10, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Ports that far more addresses probed on a day than on average over the ``days`` delivery days before.

    An alert needs ``least`` addresses and ``factor`` times the baseline; days on
    which nobody probed the port count as 0, and the first ``days`` delivery days raise none.
    """
    rows = noise_with_folders(spark, tables_dir).where(F.col("day").isNotNull())
    # One row per delivery day: the window over them is as short as the calendar.
    numbered = rows.select("day").distinct().withColumn("n", F.row_number().over(Window.orderBy("day")))
    probes = rows.select("day", "ip_norm", F.explode("raw_data.scan.port").alias("port")).dropna().distinct()
    counts = probes.groupBy("port", "day").agg(F.count(F.lit(1)).alias("n_ips")).join(numbered, "day")
    before = Window.partitionBy("port").orderBy("n").rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("n_ips").over(before), F.lit(0)) / F.lit(float(days))
    return counts.withColumn("baseline", baseline).where(
        (F.col("n") > days) & (F.col("n_ips") >= least) & (F.col("n_ips") >= factor * F.col("baseline"))
    ).select("port", "day", "n_ips", "baseline")


def reporter_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation: addresses it reports, alone or not, and how long before scanners used them."""
    arrived = read_table(spark, tables_dir, "landing_files").select("file_id", "modified_at")
    named = read_table(spark, tables_dir, "threat_events").select(
        "file_id", F.col("Event.Orgc.name").alias("org_name"), F.explode("Event.Attribute").alias("a")
    ).where(F.col("a.type").isin(*IP_TYPES)).select("file_id", "org_name", ip_norm("a.value").alias("ip")).where("ip != ''")
    reported = named.join(arrived, "file_id").groupBy("org_name", "ip").agg(F.min("modified_at").alias("reported"))
    scanned = noise_rows(spark, tables_dir).where("ip_norm != ''").join(arrived, "file_id").groupBy(F.col("ip_norm").alias("ip")).agg(
        F.min("modified_at").alias("scanned")
    )
    reporters = reported.groupBy("ip").agg(F.count(F.lit(1)).alias("n_orgs"))
    lead = F.unix_micros("scanned") - F.unix_micros("reported")
    rows = reported.join(reporters, "ip").join(scanned, "ip", "left").withColumn("lead", lead)
    counts = rows.groupBy("org_name").agg(
        F.count(F.lit(1)).alias("n_ips"), F.count_if(F.col("n_orgs") == 1).alias("n_unique"),
        F.count("lead").alias("n_scanned"), F.count_if(F.col("lead") > 0).alias("n_ahead"),
    )
    middle = nearest_rank_quantiles(rows.select("org_name", "lead"), "org_name", "lead", {"middle": 0.5})
    middle = middle.select(F.col("org_name").alias("org"), (F.col("middle") / F.lit(3_600_000_000.0)).alias("median_lead_hours"))
    return counts.join(middle, F.col("org_name").eqNullSafe(F.col("org")), "left").drop("org")


def addresses_per_set(members: DataFrame, scans: DataFrame, common: int = 1000) -> DataFrame:
    """Distinct addresses that scanned any CVE of each set: ``cve_set, n_scanner_ips``.

    ``members`` holds distinct ``cve_set, cve_id`` and ``scans`` distinct ``ip_norm, cve_id``.
    CVEs that at least ``common`` addresses scanned would pair nearly every set with nearly
    every address. For these, addresses are counted by the combination of such CVEs that they
    scanned; only the addresses of other CVEs are listed for each set.
    """
    often = scans.groupBy("cve_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= common).select("cve_id")
    combined = F.sort_array(F.collect_list("cve_id"))
    of_address = scans.join(often, "cve_id").groupBy("ip_norm").agg(combined.alias("scanned"))
    of_set = members.join(often, "cve_id").groupBy("cve_set").agg(combined.alias("held"))
    sizes = of_address.groupBy("scanned").agg(F.count(F.lit(1)).alias("n"))
    held = of_set.select("held").distinct().select("held", F.explode("held").alias("cve_id"))
    meeting = held.join(sizes.select("scanned", "n", F.explode("scanned").alias("cve_id")), "cve_id").select("held", "scanned", "n").distinct()
    by_common = of_set.join(meeting.groupBy("held").agg(F.sum("n").alias("n")), "held").select("cve_set", "n")
    # Addresses that a common CVE of the set has already counted are left out.
    rare = scans.join(often, "cve_id", "left_anti").join(of_address, "ip_norm", "left")
    listed = members.join(of_set, "cve_set", "left").join(rare, "cve_id").where(~F.coalesce(F.arrays_overlap("held", "scanned"), F.lit(False)))
    by_rare = listed.select("cve_set", "ip_norm").distinct().groupBy("cve_set").agg(F.count(F.lit(1)).alias("n"))
    return by_common.unionByName(by_rare).groupBy("cve_set").agg(F.sum("n").alias("n_scanner_ips"))


def product_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product named in vendor advisories: its vulnerabilities, their worst score and signs of exploitation."""
    advisories = read_table(spark, tables_dir, "advisories")
    latest = advisories.groupBy("advisory_id").agg(
        F.max(F.struct("revision", "lang", "title", "severity", "severity_scale", "products", "cves")).alias("b")
    )
    named = latest.select("advisory_id", "b.cves", F.explode("b.products").alias("p")).select("advisory_id", "cves", F.lower(F.trim("p")).alias("product"))
    named = named.where("product != ''")
    affected = named.select("product", F.explode("cves").alias("c")).select("product", cve_norm("c").alias("cve_id")).where("cve_id != ''").distinct()
    vulnerabilities = read_table(spark, tables_dir, "vulnerabilities")
    known = vulnerabilities.groupBy(cve_norm("id").alias("cve_id")).agg(F.count("cisaExploitAdd").alias("n_exploited"))
    scores = current_vulnerabilities(vulnerabilities, read_table(spark, tables_dir, "landing_files")).select("cve_id", "base_score")
    scans = noise_rows(spark, tables_dir).select("ip_norm", F.explode("cve").alias("c")).select("ip_norm", cve_norm("c").alias("cve_id")).distinct()
    seen = scans.select("cve_id").distinct().withColumn("seen", F.lit(True))
    facts = affected.join(known, "cve_id", "left").join(scores, "cve_id", "left").join(seen, "cve_id", "left").groupBy("product").agg(
        F.count(F.lit(1)).alias("n_cves"), F.count_if(F.col("n_exploited").isNull()).alias("n_unknown"), F.max("base_score").alias("worst_score"),
        F.count_if(F.col("n_exploited") > 0).alias("n_known_exploited"), F.count("seen").alias("n_scanned"),
    )
    # Many products share their scanned CVEs; addresses are counted once for each such set.
    scanned = affected.join(seen, "cve_id", "left_semi")
    sets = scanned.groupBy("product").agg(F.sha2(F.to_json(F.sort_array(F.collect_set("cve_id"))), 256).alias("cve_set"))
    members = scanned.join(sets, "product").select("cve_set", "cve_id").distinct()
    per_set = addresses_per_set(members, scans.where(F.col("ip_norm").isNotNull()))
    addresses = sets.join(per_set, "cve_set").drop("cve_set")
    counts = named.groupBy("product").agg(F.countDistinct("advisory_id").alias("n_advisories"))
    zeros = ["n_cves", "n_unknown", "n_known_exploited", "n_scanned", "n_scanner_ips"]
    return counts.join(facts, "product", "left").join(addresses, "product", "left").fillna(0, zeros).select(
        "product", "n_advisories", "n_cves", "n_unknown", "worst_score", "n_known_exploited", "n_scanned", "n_scanner_ips"
    )


#: Indicator kinds by the attribute type or STIX object type that names them.
KINDS = {"ip-src": "ip", "ip-dst": "ip", "hostname": "domain", "domain": "domain", "url": "url", "md5": "hash", "sha256": "hash",
         "ipv4-addr": "ip", "ipv6-addr": "ip", "domain-name": "domain", "file": "hash"}


def unified_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per indicator that any feed names, with the evidence each source holds for and against it."""
    days = read_table(spark, tables_dir, "landing_files").select("file_id", folder_day("path").alias("day"))
    kinds = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    clean = lambda kind, value: F.when(kind == "url", F.trim(value)).otherwise(F.lower(F.trim(value)))

    def evidence(rows: DataFrame, **counts) -> DataFrame:
        """The source's one row per indicator; what it doesn't count is 0."""
        rows = rows.withColumn("value", clean(F.col("kind"), F.col("value"))).where("kind is not null and value != ''").join(days, "file_id", "left")
        names = ("n_events", "n_stix", "noise_rows", "malicious_rows", "benign")
        return rows.groupBy("kind", "value").agg(
            *(counts.get(n, F.max(F.lit(0))).cast("long").alias(n) for n in names), F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )

    events = read_table(spark, tables_dir, "threat_events").select("file_id", F.col("Event.id").alias("id"), F.explode("Event.Attribute").alias("a"))
    stix = read_table(spark, tables_dir, "stix_objects").where("type = 'indicator'").select("id", "pattern", "file_id")
    hashes = (F.col("object_type") != "file") | F.col("property").startswith("hashes")
    observed = stix_comparisons(stix).where(hashes)
    found = [
        evidence(events.select("file_id", "id", kinds[F.col("a.type")].alias("kind"), F.col("a.value").alias("value")), n_events=F.countDistinct("id")),
        evidence(observed.select("file_id", "id", kinds[F.col("object_type")].alias("kind"), "value"), n_stix=F.countDistinct("id")),
        evidence(
            read_table(spark, tables_dir, "scanner_noise").select("file_id", "classification", F.lit("ip").alias("kind"), F.col("ip").alias("value")),
            noise_rows=F.count(F.lit(1)), malicious_rows=F.count_if(F.col("classification") == "malicious"),
        ),
        evidence(read_table(spark, tables_dir, "benign_services").select("file_id", F.lit("ip").alias("kind"), F.col("ip").alias("value")), benign=F.max(F.lit(1))),
    ]
    every = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    return every.groupBy("kind", "value").agg(
        *(F.sum(c).alias(c) for c in ("n_events", "n_stix", "noise_rows", "malicious_rows")),
        (F.max("benign") > 0).alias("is_benign"), F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )


def cve_exploit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each current vulnerability the first day that an advisory, an event and an exploiting scanner named it."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", folder_day("path").alias("day")).where("day is not null")

    def first_day(table: str, cves: Column, name: str) -> DataFrame:
        # Each file's ids are reduced to one row before the days are joined.
        named = read_table(spark, tables_dir, table).where(F.col("junk").isNull() if table == "scanner_noise" else F.lit(True))
        ids = named.select("file_id", F.explode(cves).alias("cve")).select("file_id", cve_norm("cve").alias("cve_id")).distinct()
        return ids.join(files, "file_id").groupBy("cve_id").agg(F.min("day").alias(name))

    in_event = F.transform(F.filter("Event.Attribute", lambda a: a["type"] == "vulnerability"), lambda a: a["value"])
    current = current_vulnerabilities(read_table(spark, tables_dir, "vulnerabilities"), read_table(spark, tables_dir, "landing_files"))
    found = current.select("cve_id", F.to_date(utc_wall_clock(F.col("published"))).alias("published_day"))
    for table, cves, name in (("advisories", F.col("cves"), "advisory_day"), ("threat_events", in_event, "report_day"), ("scanner_noise", F.col("cve"), "scan_day")):
        found = found.join(first_day(table, cves, name), "cve_id", "left")
    return found.withColumn("days_to_exploit", F.date_diff("scan_day", "published_day"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

NOISE_PORT_SURGES_SQL = f"""
WITH r AS (SELECT {_s.folder_day('f.path')} AS day, {_s.ip_norm('s.ip')} AS ip, s.raw_data.scan AS scan
           FROM scanner_noise s JOIN landing_files f USING (file_id) WHERE s.junk IS NULL),
d AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM r WHERE day IS NOT NULL)),
e AS (SELECT day, ip, unnest(scan).port AS port FROM r WHERE day IS NOT NULL),
p AS (SELECT port, day, i, count(DISTINCT ip) AS n FROM e JOIN d USING (day) WHERE port IS NOT NULL GROUP BY ALL),
b AS (SELECT a.port, a.day, a.i, a.n, coalesce((SELECT sum(q.n) FROM p q WHERE q.port = a.port AND q.i BETWEEN a.i - 7 AND a.i - 1), 0) / 7.0 AS baseline FROM p a)
SELECT port, day, n AS n_ips, baseline FROM b WHERE i > 7 AND n >= 10 AND n >= 3 * baseline"""

REPORTER_LEAD_TIME_SQL = f"""
WITH a AS (SELECT file_id, Event.Orgc.name AS org_name, unnest(Event.Attribute) AS x FROM threat_events),
r AS (SELECT org_name, {_s.ip_norm('x.value')} AS ip, min(modified_at) AS reported FROM a JOIN landing_files USING (file_id)
      WHERE x.type IN ('ip-src', 'ip-dst') AND trim(x.value) <> '' GROUP BY ALL),
s AS (SELECT {_s.ip_norm('ip')} AS ip, min(modified_at) AS scanned FROM scanner_noise JOIN landing_files USING (file_id) WHERE junk IS NULL GROUP BY ALL),
j AS (SELECT r.*, count(*) OVER (PARTITION BY r.ip) AS n_orgs, epoch_us(scanned) - epoch_us(reported) AS lead FROM r LEFT JOIN s USING (ip))
SELECT org_name, count(*) AS n_ips, count(*) FILTER (WHERE n_orgs = 1) AS n_unique, count(lead) AS n_scanned,
       count(*) FILTER (WHERE lead > 0) AS n_ahead, quantile_disc(lead, 0.5) / 3600000000.0 AS median_lead_hours
FROM j GROUP BY org_name"""

PRODUCT_EXPOSURE_SQL = CURRENT_VULNERABILITIES_CTE + f""",
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advisory_id ORDER BY revision DESC) AS k FROM advisories) WHERE k = 1),
n AS (SELECT advisory_id, cves, lower(trim(p)) AS product FROM (SELECT advisory_id, cves, unnest(products) AS p FROM l) WHERE trim(p) <> ''),
c AS (SELECT DISTINCT product, upper(trim(c)) AS cve_id FROM (SELECT product, unnest(cves) AS c FROM n) WHERE trim(c) <> ''),
k AS (SELECT upper(trim(id)) AS cve_id, count(cisaExploitAdd) AS e FROM vulnerabilities GROUP BY ALL),
s AS (SELECT DISTINCT ip, upper(trim(c)) AS cve_id FROM (SELECT {_s.ip_norm('ip')} AS ip, unnest(cve) AS c FROM scanner_noise WHERE junk IS NULL)),
g AS (SELECT product, count(DISTINCT c.cve_id) AS n_cves, count(DISTINCT c.cve_id) FILTER (WHERE e IS NULL) AS n_unknown, max(prim.cvssData.baseScore) AS worst_score,
             count(DISTINCT c.cve_id) FILTER (WHERE e > 0) AS n_known_exploited, count(DISTINCT s.cve_id) AS n_scanned, count(DISTINCT s.ip) AS n_scanner_ips
      FROM c LEFT JOIN k USING (cve_id) LEFT JOIN cur USING (cve_id) LEFT JOIN s ON s.cve_id = c.cve_id GROUP BY product)
SELECT product, count(DISTINCT advisory_id) AS n_advisories, coalesce(any_value(n_cves), 0) AS n_cves, coalesce(any_value(n_unknown), 0) AS n_unknown,
       any_value(worst_score) AS worst_score, coalesce(any_value(n_known_exploited), 0) AS n_known_exploited, coalesce(any_value(n_scanned), 0) AS n_scanned,
       coalesce(any_value(n_scanner_ips), 0) AS n_scanner_ips
FROM n LEFT JOIN g USING (product) GROUP BY product"""

_COMPARISONS = STIX_INDICATOR_OBSERVABLES_SQL.replace("SELECT id,", "SELECT id, file_id,", 1).replace("DISTINCT id,", "DISTINCT id, file_id,")

UNIFIED_INDICATORS_SQL = f"""
WITH o AS ({_COMPARISONS}),
u AS (
    SELECT 0 AS src, file_id, id, x.type AS t, x.value AS v, false AS bad FROM (SELECT file_id, Event.id AS id, unnest(Event.Attribute) AS x FROM threat_events)
    UNION ALL SELECT 1, file_id, id, object_type, value, false FROM o WHERE object_type <> 'file' OR starts_with(property, 'hashes')
    UNION ALL SELECT 2, file_id, NULL, 'ip-src', ip, coalesce(classification = 'malicious', false) FROM scanner_noise
    UNION ALL SELECT 3, file_id, NULL, 'ip-src', ip, false FROM benign_services
), k AS (
    SELECT *, CASE WHEN t IN ('ip-src', 'ip-dst', 'ipv4-addr', 'ipv6-addr') THEN 'ip' WHEN t IN ('domain', 'hostname', 'domain-name') THEN 'domain'
                   WHEN t = 'url' THEN 'url' WHEN t IN ('md5', 'sha256', 'file') THEN 'hash' END AS kind FROM u
)
SELECT kind, CASE WHEN kind = 'url' THEN trim(v) ELSE lower(trim(v)) END AS value, count(DISTINCT id) FILTER (WHERE src = 0) AS n_events,
       count(DISTINCT id) FILTER (WHERE src = 1) AS n_stix, count(*) FILTER (WHERE src = 2) AS noise_rows, count(*) FILTER (WHERE bad) AS malicious_rows,
       bool_or(src = 3) AS is_benign, CAST(count(DISTINCT src) AS INTEGER) AS n_sources, min({_s.folder_day('f.path')}) AS first_day, max({_s.folder_day('f.path')}) AS last_day
FROM k LEFT JOIN landing_files f USING (file_id) WHERE kind IS NOT NULL AND trim(v) <> '' GROUP BY 1, 2"""


CVE_EXPLOIT_TIMELINE_SQL = CURRENT_VULNERABILITIES_CTE + f""",
d AS (SELECT file_id, {_s.folder_day('f.path')} AS day FROM landing_files f WHERE day IS NOT NULL),
m AS (SELECT file_id, unnest(cves) AS cve, 'a' AS kind FROM advisories
      UNION ALL SELECT file_id, x.value, 'e' FROM (SELECT file_id, unnest(Event.Attribute) AS x FROM threat_events) WHERE x.type = 'vulnerability'
      UNION ALL SELECT file_id, unnest(cve), 's' FROM scanner_noise WHERE junk IS NULL),
g AS (SELECT upper(trim(cve)) AS cve_id, min(day) FILTER (WHERE kind = 'a') AS advisory_day, min(day) FILTER (WHERE kind = 'e') AS report_day,
             min(day) FILTER (WHERE kind = 's') AS scan_day FROM m JOIN d USING (file_id) GROUP BY 1)
SELECT cve_id, CAST(published AS DATE) AS published_day, advisory_day, report_day, scan_day,
       CAST(scan_day - CAST(published AS DATE) AS INTEGER) AS days_to_exploit
FROM cur LEFT JOIN g USING (cve_id)"""
