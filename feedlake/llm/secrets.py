"""Find credentials in texts and tell live-looking ones from widely copied examples.

Everything runs as column expressions. Regular expressions find candidates; the
hashes of their values are then counted over the whole corpus: a value that many
owners share is an example that gets copied around, one that a single owner has
may be a live credential. Long mixed tokens without a telling word beside them
count as findings only if one owner alone has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.texts import let
from feedlake.session import checkpoint_dir, read_table

#: Kinds of findings in order, with their patterns, the group holding the value, and the least length of that value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # Only whole runs are looked at, as texts are full of short ones.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    "token": (r"(?<![A-Za-z0-9_-])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}", 0, 20),
}
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
#: Findings of a text that are located together.
GROUP = 256


def _found(text: Column, kind: str) -> Column:
    """Array of (start, order, kind, end, value hash) of one kind: leftmost matches without overlap, short ones dropped."""
    pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    # The texts between matches tell where each match starts.
    steps = F.zip_with(F.transform(F.split(text, pattern), F.length), F.arrays_zip(matches.alias("m"), values.alias("v")), lambda gap, m: F.struct(gap.alias("gap"), m["m"].alias("m"), m["v"].alias("v")))
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:bigint>>")
    order = list(KINDS).index(kind)
    size = lambda step: step["gap"] + F.coalesce(F.length(step["m"]), F.lit(0))

    def add(state: Column, step: Column) -> Column:
        start, end = state["at"] + step["gap"], state["at"] + size(step)
        one = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(step["v"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(step["v"]) >= least, F.array_append(state["found"], one)).otherwise(state["found"]).alias("found"))

    def offsets(groups: Column) -> Column:
        """Where each group of steps starts in the text."""
        length = lambda group: F.aggregate(group, F.lit(0), lambda n, step: n + size(step))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(groups, start, lambda s, g: F.struct((s["at"] + length(g)).alias("at"), F.array_append(s["all"], s["at"]).alias("all")), lambda s: s["all"])

    # Lists are only appended to within a group, so that time stays in proportion to the findings.
    in_group = lambda group, at: F.aggregate(group, F.struct(at.alias("at"), empty.alias("found")), add, lambda s: s["found"])
    grouped = let(steps, lambda s: F.transform(F.sequence(F.lit(1), F.size(s), F.lit(GROUP)), lambda i: F.slice(s, i, GROUP)))
    found = let(grouped, lambda groups: F.flatten(F.zip_with(groups, offsets(groups), in_group)))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """``doc_id, found`` and ``live``, one row for each row of ``docs``.

    ``docs`` has ``doc_id, text`` and columns naming the repository and its
    owner; others are ignored. ``found`` holds the findings by start, then kind
    (``assign, access, hex, token``): ``start`` and ``end`` in code points,
    ``kind``, ``value`` (a hash), ``owners`` and ``repositories`` having that value
    anywhere in the corpus. ``live`` counts those that fewer than three owners
    have. Of the kind ``token`` only findings of a single owner that overlap no
    other finding are kept. Null texts have no findings; null owners are one owner.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(_found(text, k) for k in KINDS)).alias("found"),
    ).checkpoint()
    rows = rows.withColumn("key", F.xxhash64("doc_id", "found"))
    single = rows.where(F.size("found") > 0).select("owner", "repository", F.explode(F.array_distinct(F.col("found.value"))).alias("value"))
    # Each step combines before it shuffles, so a value in every third document costs a task one row.
    frequency = (
        single.distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    )
    findings = rows.where(F.size("found") > 0).select("key", "found").distinct().select("key", F.inline("found"))
    # A token is covered if another kind's finding before it ends behind its start, or one after it starts before its end.
    other = F.col("kind") != "token"
    before = F.max(F.when(other, F.col("end"))).over(Window.partitionBy("key").orderBy("start"))
    after = F.min(F.when(other, F.col("start"))).over(Window.partitionBy("key").orderBy(F.desc("start")))
    clear = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    counted = findings.join(frequency, "value").withColumn("clear", clear).where(other | ((F.col("owners") == 1) & F.col("clear"))).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end", "value", "owners", "repositories"))).alias("counted")
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:bigint,owners:bigint,repositories:bigint>>")
    return (
        rows.select("doc_id", "key").join(counted, "key", "left")
        .select("doc_id", F.coalesce("counted", none).alias("found"))
        .withColumn("live", F.size(F.filter("found", lambda s: s["owners"] < EXAMPLE_OWNERS)).cast("long"))
    )


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's credentials by kind, their digest, all spans and how many look live.

    A source owns its documents; those of one language count as one repository.
    """
    docs = read_table(spark, tables_dir, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = find_secrets(docs, repository="repository")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("found", lambda s: s["kind"] != "token")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), F.col("live").alias("n_live"))
