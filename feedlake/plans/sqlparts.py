"""Expression fragments for the reference SQL (DuckDB dialect) that checks the jobs.

Each fragment restates a column rule of the jobs independently of Spark, so a
job and its reference SQL only agree when both follow the rule. They take the
SQL text of their argument and return SQL text.
"""

from __future__ import annotations

LOWER_TYPES = "('ip-src','ip-dst','domain','hostname','md5','sha256','email-src')"

_FOLDER = "'^[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}(/[0-9]{2})?/[^/]+$'"
_HOUR = "'^[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}(/[0-9]{2})/[^/]+$'"


def folder_start(path: str) -> str:
    """Folder period start (TIMESTAMP), hour 00 for day folders; NULL outside real date folders."""
    day = f"regexp_extract({path}, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1)"
    hour = f"coalesce(nullif(regexp_extract({path}, {_HOUR}, 1), ''), '/00')"
    return f"(CASE WHEN regexp_matches({path}, {_FOLDER}) THEN try_strptime({day} || {hour}, '%Y/%m/%d/%H') END)"


def is_hour_folder(path: str) -> str:
    return f"regexp_matches({path}, {_HOUR})"


def folder_day(path: str) -> str:
    return f"CAST({folder_start(path)} AS DATE)"


def folder_hour(path: str) -> str:
    return f"(CASE WHEN {is_hour_folder(path)} THEN {folder_start(path)} END)"


def value_norm(t: str, v: str) -> str:
    return f"(CASE WHEN {t} IN {LOWER_TYPES} THEN lower(trim({v})) WHEN {t} = 'vulnerability' THEN upper(trim({v})) ELSE trim({v}) END)"


def ip_norm(ip: str) -> str:
    return f"lower(trim({ip}))"


def parse_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({x}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]([01]?[0-9]|2[0-3])"
        "(:[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?)? ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?)?)?$') "
        f"THEN CAST(try_strptime(substr(trim({x}), 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def epoch_seconds(x: str) -> str:
    """Whole epoch seconds of decimal text (fraction cut toward zero), NULL outside years 1-9999."""
    dec = f"TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,9))) AS BIGINT)"
    ok = f"regexp_matches(trim({x}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')"
    return f"(CASE WHEN {ok} AND {dec} BETWEEN -62135596800 AND 253402300799 THEN {dec} END)"


def epoch_ts(x: str) -> str:
    return f"make_timestamp({epoch_seconds(x)} * 1000000)"


_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$'"


def parse_ts_utc(x: str) -> str:
    """ISO-like text to a TIMESTAMP in UTC; text without zone is UTC; NULL when not ISO-like."""
    t = f"trim({x})"
    zoned = (
        f"(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {t} "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {t} || ' 00:00:00+00:00' "
        f"ELSE {t} || '+00:00' END)"
    )
    return f"(CASE WHEN regexp_matches({t}, {_ISO}) THEN (TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"


def utc(ts: str) -> str:
    """A stored instant as a UTC wall-clock TIMESTAMP."""
    return f"({ts} AT TIME ZONE 'UTC')"
