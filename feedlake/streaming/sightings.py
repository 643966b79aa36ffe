"""Alerts for reported addresses that are seen scanning soon after, from two streams.

Both streams carry the time at which their rows landed. A report waits for
sightings for a few days and is then forgotten, as are sightings too old for any
report still to come, so what is kept stays bounded. The slower stream sets
the pace: nothing is forgotten that it may still need.

Sightings aren't paired with reports: an address that is often reported and often
seen would give a row for each pair. They are counted along the time line of their address.

Each micro-batch writes what it found for each waiting report to a folder of its
own, and what later ones need to another; a repeated batch replaces both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from feedlake.functions.text import IP_TYPES, ip_norm

#: How much later than others of its time a row may be read.
SLACK = "1 hour"
_FOUND = "event_id string, ip string, reported_at timestamp, first_sighting timestamp, n_rows bigint"
_ROWS = "event_id string, ip string, at timestamp, until timestamp, n_rows bigint"


def reported_addresses(events: DataFrame, landed: str) -> DataFrame:
    """``event_id, ip, reported_at`` of event rows, which may repeat; NULL and empty addresses are left out."""
    of_type = F.filter("Event.Attribute", lambda a: a["type"].isin(*IP_TYPES))
    ips = F.array_distinct(F.transform(of_type, lambda a: ip_norm(a["value"])))
    rows = events.where("Event.id is not null").select(F.col("Event.id").alias("event_id"), F.explode(ips).alias("ip"), F.col(landed).alias("reported_at"))
    return rows.where("ip != ''")


def scanner_sightings(noise: DataFrame, landed: str) -> DataFrame:
    """``seen_ip, seen_at`` of scanner records, damaged lines left out."""
    return noise.where("junk is null").select(ip_norm("ip").alias("seen_ip"), F.col(landed).alias("seen_at")).where("seen_ip != ''")


def match_sightings(reports: DataFrame, sightings: DataFrame, days: int = 7) -> DataFrame:
    """Both sides in one frame, to match each report with sightings from its own time up to ``days`` later; works on streams and tables.

    :func:`first_sightings` and :func:`run_alerts` do the matching. Only reports have an end of waiting, ``until``.
    """
    until = F.col("reported_at") + F.expr(f"INTERVAL {days} DAYS")
    waiting = reports.select("event_id", "ip", F.col("reported_at").alias("at"), until.alias("until"), F.lit(0).cast("long").alias("n_rows"))
    none = F.lit(None)
    seen = sightings.select(
        none.cast("string").alias("event_id"), F.col("seen_ip").alias("ip"), F.col("seen_at").alias("at"),
        none.cast("timestamp").alias("until"), F.lit(1).cast("long").alias("n_rows"),
    )
    return waiting.unionByName(seen).where("at is not null")


def _summed(rows: DataFrame) -> DataFrame:
    """Each report once, and one row for all sightings of an address at the same time."""
    return rows.groupBy("event_id", "ip", "at", "until").agg(F.sum("n_rows").alias("n_rows"))


def first_sightings(matches: DataFrame) -> DataFrame:
    """One row for each report with sightings: the first of them and the number of all."""
    rows = _summed(matches)
    reports = rows.where("until is not null").drop("n_rows")
    spans = reports.select("ip", "at", "until").distinct()
    # At equal times a report starts before the sightings and ends after them.
    steps = F.explode(F.array(F.struct(F.col("at").alias("time"), F.lit(0).alias("place")), F.struct(F.col("until").alias("time"), F.lit(2).alias("place"))))
    marks = spans.select("ip", "at", "until", steps.alias("s")).select("ip", "at", "until", "s.time", "s.place", F.lit(0).cast("long").alias("n_rows"))
    line = marks.unionByName(rows.where("until is null").select("ip", "at", "until", F.col("at").alias("time"), F.lit(1).alias("place"), "n_rows"))
    address, passed = Window.partitionBy("ip"), (Window.unboundedPreceding, Window.currentRow)
    before = F.sum("n_rows").over(address.orderBy("time", "place").rowsBetween(*passed))
    following = F.min(F.when(F.col("place") == 1, F.col("time"))).over(address.orderBy(F.desc("time"), F.desc("place")).rowsBetween(*passed))
    counted = line.withColumn("before", before).withColumn("following", following).where("place != 1").groupBy("ip", "at", "until").agg(
        F.min("following").alias("first_sighting"), (F.max("before") - F.min("before")).alias("n_rows")
    )
    found = reports.join(counted.where("n_rows > 0"), ["ip", "at", "until"])
    return found.select("event_id", "ip", F.col("at").alias("reported_at"), "first_sighting", "n_rows")


def _still_needed(rows: DataFrame) -> DataFrame:
    """Reports that may still get sightings, and the sightings that these or later reports count."""
    slack = F.expr(f"INTERVAL {SLACK}")
    is_report = F.col("until").isNotNull()
    newest = rows.agg((F.max(F.when(is_report, F.col("at"))) - slack).alias("reported"), (F.max(F.when(~is_report, F.col("at"))) - slack).alias("seen"))
    # While one side has brought nothing, everything waits for it.
    paced = rows.crossJoin(F.broadcast(newest)).where(~is_report | F.coalesce(F.col("until") >= F.col("seen"), F.lit(True)))
    oldest = paced.agg(F.least(F.min(F.when(is_report, F.col("at"))), F.max("reported")).alias("since"))
    return paced.crossJoin(F.broadcast(oldest)).where(is_report | F.coalesce(F.col("at") >= F.col("since"), F.lit(True))).select(*rows.columns)


def run_alerts(matches: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Read all that has landed, store what it matches and stop; the next run goes on from there."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _summed(batch).write.mode("overwrite").parquet(f"{out}/_landed/batch={batch_id}")
        kept = [f"{out}/_waiting/batch={batch_id - 1}"] if batch_id else []
        rows = _summed(spark.read.schema(_ROWS).parquet(f"{out}/_landed/batch={batch_id}", *kept))
        first_sightings(rows).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        _still_needed(rows).write.mode("overwrite").parquet(f"{out}/_waiting/batch={batch_id}")

    return matches.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stored_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every report with a sighting so far. Each micro-batch counts anew for the reports that still wait."""
    found = spark.read.schema(_FOUND).parquet(out)
    return found.groupBy("event_id", "ip", "reported_at").agg(F.min("first_sighting").alias("first_sighting"), F.max("n_rows").alias("n_rows"))
