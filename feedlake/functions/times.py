"""Date and time parsing for loosely typed feed text.

Every parser is total: unreadable input gives NULL instead of an error, whatever
the session's ANSI setting, because each one guards its input with a pattern and
uses the ``try_*`` family of Spark functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from the epoch to 0001-01-01T00:00:00Z and to 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Hours to seconds with an optional fraction and zone; the latest time of day is 23:59:59.
_TIME = r"([01]?[0-9]|2[0-3])(:[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?)? ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?)?"
_DATE_PREFIX = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME})?$"
_ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Calendar date of text shaped ``yyyy-MM-dd`` optionally followed by a time.

    The text is trimmed first; any time part is dropped. Other shapes
    (``dd/MM/yyyy``, words, empty text) and impossible dates give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def leading_date(c: str | Column) -> Column:
    """Calendar date of text that starts ``yyyy-MM-dd``, whatever follows; NULL for other text and impossible dates."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds held as text to a timestamp.

    The fraction is cut toward zero (``1700000000.7`` is 2023-11-14 22:13:20 UTC);
    ``0`` is the epoch itself. Text that is not a plain decimal number, or an
    instant outside years 0001-9999, gives NULL. The instant never depends on the
    session time zone.
    """
    t = F.trim(_col(c))
    seconds = F.when(t.rlike(_DECIMAL_TEXT), t).try_cast("decimal(38,9)").try_cast("long")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def parse_timestamp(c: str | Column, assume_utc: bool = False) -> Column:
    """ISO-like date-time text to a timestamp.

    ``yyyy-MM-dd[T| ]HH:mm:ss[.fraction]`` with ``Z`` or an offset is that instant;
    without a zone it is read in the session time zone, or in UTC with
    ``assume_utc``; a bare date is midnight. Anything else gives NULL.
    """
    t = F.trim(_col(c))
    if assume_utc:
        has_zone = t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
        bare_date = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        t = F.when(has_zone, t).when(bare_date, F.concat(t, F.lit("T00:00:00Z"))).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_ISO_TIMESTAMP), t).try_cast("timestamp")


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows its UTC wall-clock time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def delay_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both timestamps)."""
    return F.unix_seconds(end) - F.unix_seconds(start)


# Stamp grains a load may use, with the partition column type each produces.
STAMP_GRAINS = ("day", "hour")


def stamp_value(load_time: dt.datetime, grain: str) -> dt.date | dt.datetime:
    """The constant a load writes into its stamp column: the load day or hour."""
    if grain == "day":
        return load_time.date()
    if grain == "hour":
        return load_time.replace(minute=0, second=0, microsecond=0)
    raise ValueError(f"stamp grain must be one of {STAMP_GRAINS}, got {grain!r}")


def stamp_column(load_time: dt.datetime, grain: str) -> Column:
    """A typed literal for the load stamp: a date for ``day``, a timestamp for ``hour``.

    ``load_time`` should be timezone-aware; a naive value is taken as UTC.
    """
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    value = stamp_value(load_time.astimezone(dt.timezone.utc), grain)
    if grain == "day":
        return F.lit(value).cast("date")
    return F.lit(value).cast("timestamp")
