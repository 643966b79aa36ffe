"""Feed rules: per-feed clean-up applied to a stamped batch before it is written.

A rule is a function ``(batch, stamp_column) -> DataFrame`` built only from
column expressions, so it adds projections to the plan and no Python runs on
the executors. Rules are looked up by name in :data:`FEED_RULES`; registering
anything that is not callable is refused at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlake.functions.shapes import nested_to_json, pin_string_array, q, rename_nested_field, scalars_to_string, unwrap_struct
from feedlake.functions.times import epoch_to_timestamp, leading_date, parse_timestamp

Rule = Callable[[DataFrame, str], DataFrame]


def threat_event_rule(df: DataFrame, stamp_column: str) -> DataFrame:
    """Event-envelope records: lift ``Event``'s fields, keep the stamp, drop the rest.

    Arrays and structs become compact JSON text, other non-text values text;
    ``date`` becomes a date and ``timestamp`` / ``publish_timestamp`` (epoch
    seconds) timestamps. A damaged line or a record without ``Event`` gives a
    row of NULLs.
    """
    if "Event" not in df.columns:
        return df.select(q(stamp_column))
    out = unwrap_struct(df, "Event", keep=[stamp_column], keep_first=False)
    out = nested_to_json(out, exclude=[stamp_column])
    out = scalars_to_string(out, exclude=[stamp_column])
    fixes = {}
    if "date" in out.columns:
        fixes["date"] = leading_date("date")
    for c in ("timestamp", "publish_timestamp"):
        if c in out.columns:
            fixes[c] = epoch_to_timestamp(c)
    return out.withColumns(fixes) if fixes else out


def scanner_noise_rule(df: DataFrame, stamp_column: str) -> DataFrame:
    """Scanner observations: ``raw_data.temporal_data`` is renamed ``temporal_data_str`` in place."""
    return rename_nested_field(df, "raw_data", "temporal_data", "temporal_data_str")


def benign_service_rule(df: DataFrame, stamp_column: str) -> DataFrame:
    """Benign-service snapshots: ``scan_time`` text becomes a timestamp; other columns stay text."""
    if "scan_time" not in df.columns:
        return df
    return df.withColumn("scan_time", parse_timestamp("scan_time", assume_utc=True))


def vulnerability_rule(df: DataFrame, stamp_column: str) -> DataFrame:
    """Vulnerability records: ``cveTags`` is pinned to ``array<string>`` whatever the batch inferred."""
    return pin_string_array(df, "cveTags")


FEED_RULES: dict[str, Rule] = {}


def register_rule(name: str, rule: Rule) -> None:
    """Register a feed rule; a non-callable is refused here rather than at write time."""
    if not callable(rule):
        raise TypeError(f"feed rule {name!r} must be callable, got {type(rule).__name__}")
    FEED_RULES[name] = rule


def apply_feed_rule(df: DataFrame, rule_name: str | None, stamp_column: str) -> DataFrame:
    """Apply the named rule; no name leaves the batch unchanged, an unknown name raises."""
    if rule_name is None:
        return df
    if rule_name not in FEED_RULES:
        raise KeyError(f"no feed rule named {rule_name!r}; known: {sorted(FEED_RULES)}")
    return FEED_RULES[rule_name](df, stamp_column)


register_rule("threat_event", threat_event_rule)
register_rule("scanner_noise", scanner_noise_rule)
register_rule("benign_service", benign_service_rule)
register_rule("vulnerability", vulnerability_rule)
