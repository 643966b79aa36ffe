r"""Format conversations for training, proven by reading them back.

A turn is written as ``[INST] text [/INST]`` (user), `` text </s>`` (assistant)
or ``[ROLE] role [TEXT] text [/TEXT]`` (any other role). A deterministic parser
reads the formatted text back. Where the turns it finds differ from the source,
a text holds control strings of the template; these get a backslash behind their
bracket (``[\INST]``), and those that have backslashes there get one more, which
the parser takes off again. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?(?:INST|ROLE|TEXT)\]|/s>)"
_TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """One backslash more in each control string."""
    return F.regexp_replace(text, rf"([\[<])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """One backslash less in each control string that has any."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*){_CONTROL}", r"$1$2$3")


def _pieces(turn: Column, escaped: Column | None) -> tuple[Column, Column, Column]:
    """What stands before, in and after the text of a turn."""
    safe = lambda c: F.when(escaped, escape(c)).otherwise(c) if escaped is not None else c
    role = turn["role"]
    before = F.when(role == "user", "[INST] ").when(role == "assistant", " ").otherwise(F.concat(F.lit("[ROLE] "), safe(role), F.lit(" [TEXT] ")))
    after = F.when(role == "user", " [/INST]").when(role == "assistant", " </s>").otherwise(" [/TEXT]")
    return before, safe(turn["text"]), after


def render(turns: Column, escaped: Column | None = None) -> Column:
    """The formatted text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(*_pieces(t, escaped))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, with ``raw``, the text as it stands there, and ``skipped``, the characters before it."""
    parts = F.filter(F.split(formatted, r"(?<= (?:\[/INST\]|</s>|\[/TEXT\]))"), lambda p: p != "")

    def turn(p: Column) -> Column:
        other, user = p.endswith(" [/TEXT]"), p.endswith(" [/INST]")
        head = F.when(other, F.locate(" [TEXT] ", p) + 7).when(user, 7).otherwise(1)
        tail = F.when(other | user, 8).otherwise(5)
        raw = F.substring(p, head + 1, F.greatest(F.length(p) - head - tail, F.lit(0)))
        role = F.when(other, unescape(F.substring(p, F.lit(8), F.greatest(head - 15, F.lit(0))))).when(user, "user").otherwise("assistant")
        return F.struct(role.alias("role"), unescape(raw).alias("text"), raw.alias("raw"), head.alias("skipped"), F.length(p).alias("size"))

    return F.transform(parts, turn)


def _plain(parsed: Column) -> Column:
    return F.transform(parsed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``turns`` and ``loss`` as read back from it, and ``faithful``.

    ``turns`` has ``conv_id, turn, role`` and ``text``; other columns are
    ignored. Turns stand by number, then role and text; repeated rows stay and
    null numbers come first. Null texts and roles count as empty, and rows without
    conv_id form one conversation. ``loss`` marks the assistant's texts in
    ``formatted``, the part to learn from: ``start`` and ``length`` in characters.
    ``faithful`` says that reading back gave the source turns, which holds for all.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    listed = turns.select("conv_id", "turn", empty("role"), empty("text")).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("s"))
    source = listed.select("conv_id", F.transform("s", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(_TURNS).alias("source"))
    first = source.withColumn("conflict", _plain(parse(render(F.col("source")))) != F.col("source"))
    read = first.withColumn("formatted", render(F.col("source"), F.col("conflict"))).withColumn("parsed", parse(F.col("formatted")))
    marks = F.aggregate(
        "parsed",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda s, t: F.struct(
            (s["at"] + t["size"]).alias("at"),
            F.when(t["role"] == "assistant", F.array_append(s["loss"], F.struct((s["at"] + t["skipped"]).alias("start"), F.length(t["raw"]).alias("length"))))
            .otherwise(s["loss"]).alias("loss"),
        ),
        lambda s: s["loss"],
    )
    return read.select("conv_id", "formatted", _plain(F.col("parsed")).alias("turns"), marks.alias("loss"), (_plain(F.col("parsed")) == F.col("source")).alias("faithful"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, all taken from the formatted text: its turns and what the loss mask covers."""
    done = format_conversations(turns)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda m: unescape(F.substring(F.col("formatted"), m["start"], m["length"]))), "")
    return done.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "faithful",
    )
