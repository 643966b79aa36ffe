"""A blocklist kept up to date night by night, stored as the entries that join or leave it.

Firewalls need only the changes of a night, and all changes up to a night, applied
in order, give its whole list. An update adds every night that is missing, in one
pass: each version of an event lists its indicators from the night it landed until
a newer version lands, it grows too old, or the address turns out to be a benign
service's. Where the number of such spans rises from or falls to zero, the list changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.text import ip_norm, value_norm
from feedlake.functions.times import epoch_to_timestamp
from feedlake.operators.versions import BEST
from feedlake.plans import sqlparts as _s
from feedlake.plans.events import CURRENT_EVENTS_CTE, blocklist_kind, event_partials
from feedlake.session import read_table, work_dir
from feedlake.sinks.tables import FeedTable

#: Days for which an event version stays on the list.
LISTED_DAYS = 30


def nights(events: DataFrame, benign: DataFrame, files: DataFrame) -> DataFrame:
    """Days (``run_day``) on which a file with event or benign-service rows landed; the list is renewed at their end."""
    used = events.select("file_id").union(benign.select("file_id")).distinct()
    return files.join(used, "file_id", "left_semi").select(F.to_date("modified_at").alias("run_day")).where("run_day IS NOT NULL").distinct()


def listed_spans(events: DataFrame, benign: DataFrame, files: DataFrame) -> DataFrame:
    """Spans of days in which an event version lists an indicator: ``kind, value, first, end`` (``end`` excluded)."""
    newest_of_day = event_partials(events, files, source=F.to_date("modified_at").alias("first"))
    by_day = Window.partitionBy("event_id").orderBy("first")
    current = newest_of_day.select("first", F.max(BEST).over(by_day).alias("v"), F.lead("first").over(by_day).alias("replaced"))
    too_old = F.date_add(F.to_date("v.version_ts"), LISTED_DAYS + 1)
    listed = current.select("first", F.least("replaced", too_old).alias("end"), F.explode("v.event.Attribute").alias("a")).where("a.to_ids AND first < end")
    spans = listed.select(
        blocklist_kind(F.col("a.type")).alias("kind"), value_norm(F.col("a.type"), F.col("a.value")).alias("value"), "first", "end"
    ).where("kind IS NOT NULL").distinct()
    known = benign.join(files, "file_id").groupBy(ip_norm("ip").alias("ip")).agg(F.min(F.to_date("modified_at")).alias("benign_from"))
    same = (F.col("kind") == "ip") & (F.col("value") == F.col("ip"))
    return spans.join(known, same, "left").select("kind", "value", "first", F.least("end", "benign_from").alias("end")).where("first < end")


def blocklist_changes(events: DataFrame, benign: DataFrame, files: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Entries that joined or left the list in each night after ``after``: ``run_day, kind, value, change``.

    ``files`` are those landed so far. Versions too old for the list of ``after``
    can't return to it, so only those of the days before are read.
    """
    version = epoch_to_timestamp(F.col("Event.timestamp"))
    oldest = F.date_sub(F.lit(after), LISTED_DAYS).cast("timestamp") if after else None
    recent = events.where(version.isNotNull() if after is None else version >= oldest)
    # The nights are few, at most one a day; every date belongs to the next night.
    previous = F.lag("run_day").over(Window.orderBy("run_day"))
    calendar = nights(events, benign, files).select("run_day", F.coalesce(F.date_add(previous, 1), "run_day").alias("since")).select(
        "run_day", F.explode(F.sequence("since", "run_day")).alias("day")
    )
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))
    steps = listed_spans(recent, benign, files).select("kind", "value", F.inline(ends)).groupBy("kind", "value", "day").agg(F.sum("step").alias("step"))
    nightly = steps.join(calendar, "day").groupBy("kind", "value", "run_day").agg(F.sum("step").alias("step"))
    counted = nightly.withColumn("n", F.sum("step").over(Window.partitionBy("kind", "value").orderBy("run_day")))
    change = F.when((F.col("n") > 0) & (F.col("n") == F.col("step")), "added").when((F.col("n") == 0) & (F.col("step") < 0), "removed")
    changes = counted.select("run_day", "kind", "value", change.alias("change")).where("change IS NOT NULL")
    return changes if after is None else changes.where(F.col("run_day") > F.lit(after))


def blocklist_table(spark: SparkSession, location: str) -> FeedTable:
    """The stored changes, one partition a night."""
    return FeedTable(spark, "blocklist_changes", location, stamp_column="run_day")


def update_blocklist(table: FeedTable, events: DataFrame, benign: DataFrame, files: DataFrame) -> None:
    """Add the changes of every night since the last update; without such a night, nothing changes.

    A stopped update leaves no record of itself, so the next one writes the same
    nights again, over what is there. Leave files of an unfinished day out of ``files``.
    """
    done = table.history().agg(F.to_date(F.max("stamp"))).first()[0]
    last = nights(events, benign, files).agg(F.max("run_day")).first()[0]
    if last is not None and (done is None or last > done):
        table.write(blocklist_changes(events, benign, files, done), "overwrite", stamp=str(last))


def current_blocklist(changes: DataFrame) -> DataFrame:
    """The list (``kind, value``) that the changes so far add up to."""
    return changes.groupBy("kind", "value").agg(F.max_by("change", "run_day").alias("change")).where("change = 'added'").drop("change")


def blocklist_nightly_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every night since the first file landed has added to the blocklist and removed from it."""
    table = blocklist_table(spark, work_dir(spark, "blocklist"))
    events, benign, files = (read_table(spark, tables_dir, t) for t in ("threat_events", "benign_services", "landing_files"))
    update_blocklist(table, events, benign, files)
    columns = ("run_day", "kind", "value", "change")
    return table.read().select(*columns) if table.exists() else blocklist_changes(events, benign, files).select(*columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Builds the whole list of every night on its own and compares it with the night before.
BLOCKLIST_NIGHTLY_UPDATES_SQL = CURRENT_EVENTS_CTE + f""",
landed AS (SELECT file_id, CAST({_s.utc('modified_at')} AS DATE) AS day FROM landing_files),
runs AS (SELECT day AS run_day, lead(day) OVER (ORDER BY day) AS next_run
         FROM (SELECT DISTINCT day FROM landed
               WHERE day IS NOT NULL AND file_id IN (SELECT file_id FROM threat_events UNION SELECT file_id FROM benign_services))),
seen AS (SELECT run_day, ev.*, row_number() OVER (PARTITION BY run_day, event_id ORDER BY version_ts DESC NULLS LAST, modified_at DESC,
                path DESC, n_attributes DESC, info DESC NULLS LAST, attr_key DESC NULLS LAST) AS rn
         FROM runs JOIN ev ON CAST(ev.modified_at AS DATE) <= run_day),
x AS (SELECT run_day, unnest(event.Attribute) AS a FROM seen WHERE rn = 1 AND version_ts >= run_day - INTERVAL 30 DAY),
k AS (SELECT run_day, {_s.value_norm('a.type', 'a.value')} AS value,
             CASE WHEN a.type IN ('ip-src', 'ip-dst') THEN 'ip' WHEN a.type IN ('domain', 'hostname') THEN 'domain'
                  WHEN a.type = 'url' THEN 'url' WHEN a.type IN ('md5', 'sha256') THEN 'hash' END AS kind
      FROM x WHERE a.to_ids),
benign AS (SELECT {_s.ip_norm('ip')} AS ip, min(day) AS day FROM benign_services JOIN landed USING (file_id) GROUP BY 1),
listed AS (SELECT DISTINCT k.run_day, kind, value FROM k LEFT JOIN benign b ON kind = 'ip' AND value = b.ip AND b.day <= k.run_day
           WHERE kind IS NOT NULL AND b.day IS NULL),
kept AS (SELECT next_run AS run_day, kind, value FROM listed JOIN runs USING (run_day) WHERE next_run IS NOT NULL)
SELECT run_day, kind, value, 'added' AS change FROM (SELECT * FROM listed EXCEPT SELECT * FROM kept)
UNION ALL
SELECT run_day, kind, value, 'removed' AS change FROM (SELECT * FROM kept EXCEPT SELECT * FROM listed)"""
