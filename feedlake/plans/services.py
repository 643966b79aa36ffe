"""History of known benign service addresses over the daily snapshots of the benign-service list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.folders import folder_day
from feedlake.functions.text import IP_TYPES, ip_norm
from feedlake.functions.times import utc_wall_clock
from feedlake.operators.history import daily_best, versions_from_days
from feedlake.operators.versions import BEST
from feedlake.plans import sqlparts as _s
from feedlake.plans.events import CURRENT_EVENTS_CTE, event_attributes_flat
from feedlake.session import read_table, work_dir
from feedlake.sinks.merged import MergeTable


def benign_days(benign: DataFrame, files: DataFrame) -> DataFrame:
    """Per address and folder day: provider (trimmed, lower-cased) and category from that day's latest file."""
    rows = benign.join(files.select("file_id", "path", "modified_at"), "file_id").select(
        ip_norm("ip").alias("ip"),
        folder_day("path").alias("day"),
        F.lower(F.trim("name")).alias("name"),
        "category",
        "modified_at",
        "path",
    )
    return daily_best(rows, "ip", "day", ["modified_at", "path"], ["name", "category"])


def benign_table(spark: SparkSession, location: str) -> MergeTable:
    """The stored daily state of benign addresses; merge :func:`benign_days` of new files into it, late days too."""
    return MergeTable(spark, location, ["ip", "day"])


def stored_history(table: MergeTable) -> DataFrame:
    """One row per run of unchanged provider and category of each address in a stored state."""
    daily = table.read().select("ip", "day", f"{BEST}.name", f"{BEST}.category")
    return versions_from_days(daily, "ip", "day", ["name", "category"])


def benign_services_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all daily lists into a stored state and return its slowly changing history."""
    table = benign_table(spark, work_dir(spark, "benign-services"))
    table.merge(benign_days(read_table(spark, tables_dir, "benign_services"), read_table(spark, tables_dir, "landing_files")), "benign_services")
    return stored_history(table)


#: Days of a time bucket in which reports meet the versions of an address.
BUCKET_DAYS = 30


def versions_at(events: DataFrame, versions: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``events`` with ``listed`` and the ``values`` of the version valid on ``day``, NULL if there is none.

    ``versions`` has ``key, valid_from, valid_to`` (exclusive; NULL never ends)
    and ``values``. Both sides are dealt to buckets of days, so an event only
    meets versions that are valid around its day, however many its key has.
    """
    last = events.agg(F.max(day)).first()[0]
    bucket = lambda c: F.floor(F.unix_date(c) / BUCKET_DAYS)
    # Open versions reach as far as there are events.
    end = F.greatest(F.coalesce(F.date_sub("valid_to", 1), F.lit(last).cast("date")), F.col("valid_from"))
    spread = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", *values, F.explode(F.sequence(bucket("valid_from"), bucket(end))).alias("_bucket"))
    valid = (F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    same = (F.col(key) == F.col("_key")) & (bucket(F.col(day)) == F.col("_bucket"))
    found = events.join(spread, same & valid, "left")
    return found.select(*events.columns, F.col("_key").isNotNull().alias("listed"), *values)


def benign_when_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported address that is ever a benign service's: whether it was listed on the day of the report, and as whose."""
    flat = event_attributes_flat(spark, tables_dir).where(F.col("attr_type").isin(*IP_TYPES) & F.col("value_norm").isNotNull())
    day = F.to_date(utc_wall_clock(F.col("version_ts")))
    reports = flat.select("event_id", F.col("value_norm").alias("ip"), day.alias("reported_day")).distinct()
    history = benign_services_history(spark, tables_dir)
    first = history.groupBy("ip").agg(F.min("valid_from").alias("listed_from"))
    found = versions_at(reports.join(first, "ip"), history, "ip", "reported_day", ["name", "category"])
    was_benign = F.when(F.col("reported_day").isNotNull(), F.col("listed"))
    return found.select("event_id", "ip", "reported_day", was_benign.alias("was_benign"), "name", "category", "listed_from")


def load_changes(rows: DataFrame, load: str, key: str, columns: list[str]) -> DataFrame:
    """How each load differs from the one before, as bags of rows.

    Returns ``load``, the ``columns`` and the copies ``n_before`` and ``n_after``
    of each distinct row whose number differs, with ``change``: ``added`` or
    ``removed`` if only one of the two loads has rows of that ``key``, else
    ``changed``. Adding and removing those copies turns one load into the next.
    """
    counted = rows.groupBy(load, *columns).agg(F.count(F.lit(1)).alias("n"))
    # One row for each load.
    loads = rows.select(load).distinct().withColumn("_next", F.lead(load).over(Window.orderBy(load))).withColumn("_first", F.lag(load).over(Window.orderBy(load)).isNull())
    sides = F.array(
        F.struct(F.when(~F.col("_first"), F.col(load)).alias("at"), F.lit(0).alias("n_before"), F.col("n").alias("n_after")),
        F.struct(F.col("_next").alias("at"), F.col("n").alias("n_before"), F.lit(0).alias("n_after")),
    )
    both = counted.join(loads, load).select(*columns, F.inline(sides)).where("at is not null")
    compared = both.groupBy(F.col("at").alias(load), *columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    of_key = Window.partitionBy(load, key)
    change = F.when(F.sum("n_before").over(of_key) == 0, "added").when(F.sum("n_after").over(of_key) == 0, "removed").otherwise("changed")
    return compared.withColumn("change", change).where("n_before != n_after")


def benign_services_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row by row, what each day's list of benign services changes against the day before; scan times aside."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", folder_day("path").alias("day")).where("day is not null")
    rows = read_table(spark, tables_dir, "benign_services").join(files, "file_id")
    return load_changes(rows, "day", "ip", ["ip", "name", "category", "description", "trust_level", "reference"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

BENIGN_SERVICES_HISTORY_SQL = f"""
WITH r AS (
    SELECT lower(trim(b.ip)) AS ip, lower(trim(b.name)) AS name, b.category, {_s.folder_day('f.path')} AS day,
           f.modified_at, f.path
    FROM benign_services b JOIN landing_files f USING (file_id)
), d AS (
    SELECT * FROM (
        SELECT ip, day, name, category,
               row_number() OVER (PARTITION BY ip, day ORDER BY modified_at DESC, path DESC, name DESC NULLS LAST,
                                  category DESC NULLS LAST) AS rn
        FROM r WHERE day IS NOT NULL) WHERE rn = 1
), c AS (
    SELECT *, CASE WHEN lag(day) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name
                        OR lag(category) OVER w IS DISTINCT FROM category THEN 1 ELSE 0 END AS chg
    FROM d WINDOW w AS (PARTITION BY ip ORDER BY day)
), v AS (SELECT * FROM c WHERE chg = 1)
SELECT ip, day AS valid_from, name, category, lead(day) OVER (PARTITION BY ip ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY ip ORDER BY day) IS NULL AS is_current
FROM v"""


BENIGN_WHEN_REPORTED_SQL = CURRENT_EVENTS_CTE + f""",
p AS (SELECT DISTINCT event_id, value_norm AS ip, CAST(version_ts AS DATE) AS reported_day FROM flat
      WHERE attr_type IN ('ip-src', 'ip-dst') AND value_norm IS NOT NULL),
h AS ({BENIGN_SERVICES_HISTORY_SQL})
SELECT event_id, p.ip, reported_day, CASE WHEN reported_day IS NOT NULL THEN h.ip IS NOT NULL END AS was_benign, name, category,
       (SELECT min(valid_from) FROM h f WHERE f.ip = p.ip) AS listed_from
FROM p LEFT JOIN h ON h.ip = p.ip AND valid_from <= reported_day AND (valid_to IS NULL OR reported_day < valid_to)
WHERE p.ip IN (SELECT ip FROM h WHERE ip IS NOT NULL)"""

BENIGN_SERVICES_CHANGES_SQL = f"""
WITH r AS (SELECT {_s.folder_day('f.path')} AS day, ip, name, category, description, trust_level, reference
           FROM benign_services JOIN landing_files f USING (file_id) WHERE day IS NOT NULL),
g AS (SELECT *, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM r)),
b AS (SELECT d.day, ip, name, category, description, trust_level, reference, 0 AS n_before, n AS n_after FROM d JOIN g ON g.day = d.day WHERE before IS NOT NULL
      UNION ALL SELECT d.day, ip, name, category, description, trust_level, reference, n, 0 FROM d JOIN g ON g.day = d.before),
c AS (SELECT day, ip, name, category, description, trust_level, reference, sum(n_before) AS n_before, sum(n_after) AS n_after FROM b GROUP BY ALL)
SELECT day, ip, name, category, description, trust_level, reference, CAST(n_before AS BIGINT) AS n_before, CAST(n_after AS BIGINT) AS n_after,
       CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.day = c.day AND b.ip IS NOT DISTINCT FROM c.ip AND b.n_before > 0) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.day = c.day AND b.ip IS NOT DISTINCT FROM c.ip AND b.n_after > 0) THEN 'removed'
            ELSE 'changed' END AS change
FROM c WHERE n_before != n_after"""
