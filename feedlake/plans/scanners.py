"""Who is behind the scanning: heavy networks, ports probed together, and address counts over any span of days."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.plans.noise import noise_rows, noise_with_folders
from feedlake.session import read_table, work_dir

_IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}$"


def heavy_networks(addresses: DataFrame, ip: str, least_share: float = 0.01) -> DataFrame:
    """Networks of 32, 24, 16 and 8 bits with at least that share of the rows, apart from their own heavy parts.

    Returns ``network, n_rows`` and ``n_rest``, the rows in no smaller network of
    the result. Other text than plain IPv4 addresses is ignored. Rows are counted by
    address first; each level then adds up the one below, so levels shrink.
    """
    address = F.trim(ip)
    level = addresses.where(address.rlike(_IPV4)).groupBy(address.alias("prefix")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_rest", F.col("n_rows"))
    least = least_share * (level.agg(F.sum("n_rows")).first()[0] or 0)
    found = []
    for parts in (4, 3, 2, 1):
        if parts < 4:
            left = F.when(F.col("n_rest") >= least, F.lit(0)).otherwise(F.col("n_rest"))
            level = level.groupBy(F.substring_index("prefix", ".", parts).alias("prefix")).agg(F.sum("n_rows").alias("n_rows"), F.sum(left).alias("n_rest"))
        network = F.concat(F.col("prefix"), F.lit(".0" * (4 - parts) + f"/{8 * parts}"))
        found.append(level.where(F.col("n_rest") >= least).select(network.alias("network"), "n_rows", "n_rest"))
    return reduce(DataFrame.union, found)


def noise_heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of any size that at least 1% of all scanner rows come from, without what their heavy parts explain."""
    return heavy_networks(read_table(spark, tables_dir, "scanner_noise").where("junk is null"), "ip")


def frequent_sets(baskets: DataFrame, items: str, least_share: float) -> DataFrame:
    """Largest sets of two or more items that at least that share of the baskets hold in full: ``items, n, share``.

    ``items`` is an array without repeats or NULLs. A set within a larger frequent set is left out.
    """
    total = baskets.count()
    # Slightly lowered, as the share times the total may come out just above a whole number.
    model = FPGrowth(itemsCol=items, minSupport=max(least_share * (1 - 1e-9), 1e-12)).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    parts = sets.select(F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items")).distinct()
    return sets.where(F.size("items") > 1).join(parts, "items", "left_anti").select("items", "n", (F.col("n") / total).alias("share"))


def noise_port_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of ports that at least 5% of all scanner addresses probe together."""
    ports = noise_rows(spark, tables_dir).where("ip_norm is not null").select("ip_norm", F.explode("raw_data.scan.port").alias("port"))
    baskets = ports.where("port is not null").groupBy("ip_norm").agg(F.collect_set("port").alias("ports"))
    return frequent_sets(baskets, "ports", 0.05).select(F.col("items").alias("ports"), F.col("n").alias("n_ips"), "share")


class DailySummaries:
    """Stored sketches of the distinct values of each day, which answer any span of days without the rows.

    A day is summarised once, in a folder of its own; writing it again replaces it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def store(self, rows: DataFrame, day: str, value: str) -> None:
        """Summarise every day in ``rows``; NULL values don't count, days without any keep an empty sketch."""
        sketches = rows.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, F.lit(14)).alias("sketch"))
        sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.location)

    def distinct(self, spans: tuple[int, ...]) -> DataFrame:
        """``day, span_days, estimate``: distinct values of the ``span_days`` days ending with each stored day.

        The window runs over one row for each calendar day.
        """
        ordered = Window.orderBy(F.unix_date("day"))

        def estimate(span: int) -> Column:
            return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ordered.rangeBetween(1 - span, 0))).cast("double")

        stored = self.spark.read.schema("sketch binary, day date").parquet(self.location)
        answers = F.array(*(F.struct(F.lit(s).alias("span_days"), estimate(s).alias("estimate")) for s in spans))
        return stored.select("day", answers.alias("answers")).select("day", F.inline("answers"))


def noise_distinct_ips_spans_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct scanner addresses of the week, month and quarter ending with each folder day."""
    summaries = DailySummaries(spark, work_dir(spark, "daily-addresses"))
    summaries.store(noise_with_folders(spark, tables_dir).where("day is not null"), "day", "ip_norm")
    return summaries.distinct((7, 30, 90)).withColumnRenamed("estimate", "est_ips")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PART = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PREFIX = "array_to_string(string_split(ip, '.')[1:{0}], '.')"
NOISE_HEAVY_NETWORKS_SQL = f"""
WITH r AS (SELECT trim(ip) AS ip FROM scanner_noise WHERE junk IS NULL AND regexp_full_match(trim(ip), '{_PART}([.]{_PART}){{3}}')),
t AS (SELECT 0.01 * count(*) AS least FROM r),
a AS (SELECT ip, {_PREFIX.format(3)} AS p3, {_PREFIX.format(2)} AS p2, {_PREFIX.format(1)} AS p1 FROM r),
h4 AS (SELECT ip, count(*) AS n FROM a GROUP BY ip HAVING n >= (SELECT least FROM t)),
h3 AS (SELECT p3, count(*) AS n FROM a WHERE ip NOT IN (SELECT ip FROM h4) GROUP BY p3 HAVING n >= (SELECT least FROM t)),
h2 AS (SELECT p2, count(*) AS n FROM a WHERE ip NOT IN (SELECT ip FROM h4) AND p3 NOT IN (SELECT p3 FROM h3)
       GROUP BY p2 HAVING n >= (SELECT least FROM t)),
h1 AS (SELECT p1, count(*) AS n FROM a WHERE ip NOT IN (SELECT ip FROM h4) AND p3 NOT IN (SELECT p3 FROM h3) AND p2 NOT IN (SELECT p2 FROM h2)
       GROUP BY p1 HAVING n >= (SELECT least FROM t))
SELECT ip || '/32' AS network, n AS n_rows, n AS n_rest FROM h4
UNION ALL SELECT p3 || '.0/24', (SELECT count(*) FROM a WHERE a.p3 = h3.p3), n FROM h3
UNION ALL SELECT p2 || '.0.0/16', (SELECT count(*) FROM a WHERE a.p2 = h2.p2), n FROM h2
UNION ALL SELECT p1 || '.0.0.0/8', (SELECT count(*) FROM a WHERE a.p1 = h1.p1), n FROM h1"""
