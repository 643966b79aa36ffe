"""Folder periods: the ``yyyy/mm/dd[/hh]`` folder a landed file sits in.

Feeds land files under ``<root>/yyyy/mm/dd/<name>`` or ``<root>/yyyy/mm/dd/hh/<name>``.
The folder names a period of delivery time, not record time. Paths here are
relative to the store root, so their first segment is the feed root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# root / yyyy / mm / dd [/ hh] / file name
_FOLDER_PATTERN = r"^([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/([0-9]{2}))?/([^/]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_root(path: str | Column) -> Column:
    """First segment of a store-relative path: the feed root."""
    return F.substring_index(_col(path), "/", 1)


def path_folder(path: str | Column) -> Column:
    """The folder of a path: everything before the last slash."""
    p = _col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def _parts(path: str | Column) -> tuple[Column, list[Column]]:
    p = _col(path)
    matched = p.rlike(_FOLDER_PATTERN)
    y, m, d = (F.regexp_extract(p, _FOLDER_PATTERN, i).cast("int") for i in (2, 3, 4))
    h = F.regexp_extract(p, _FOLDER_PATTERN, 5)
    hour = F.when(h == "", F.lit(0)).otherwise(h.cast("int"))
    return matched, [y, m, d, hour, F.lit(0), F.lit(0)]


def folder_start(path: str | Column) -> Column:
    """Start of the file's folder period as a UTC instant, hour 0 for a day folder.

    NULL unless the folder right after the root is exactly ``yyyy/mm/dd`` or
    ``yyyy/mm/dd/hh`` naming a real calendar day and an hour 00-23. Folder
    names are UTC, so the instant does not depend on the session time zone.
    """
    matched, parts = _parts(path)
    return F.when(matched, F.try_make_timestamp(*parts, F.lit("UTC")))


def folder_period(path: str | Column) -> Column:
    """The folder period as a wall-clock ``timestamp_ntz`` (UTC), for comparing with a start period."""
    matched, parts = _parts(path)
    return F.when(matched, F.try_make_timestamp_ntz(*parts))


def is_hour_folder(path: str | Column) -> Column:
    """True when the file sits in an hour folder (``yyyy/mm/dd/hh``)."""
    return F.regexp_extract(_col(path), _FOLDER_PATTERN, 5) != ""


def folder_day(path: str | Column) -> Column:
    """Calendar day of the file's date folder, NULL outside real date folders."""
    return F.to_date(folder_period(path))


def folder_hour(path: str | Column) -> Column:
    """Hour of the file's hour folder; NULL for day folders and non-date folders."""
    return F.when(is_hour_folder(path), folder_start(path))


def folder_end(path: str | Column) -> Column:
    """End of the folder period: one day after a day folder, one hour after an hour folder."""
    start = folder_start(path)
    return F.when(
        is_hour_folder(path), start + F.expr("INTERVAL 1 HOUR")
    ).otherwise(start + F.expr("INTERVAL 1 DAY"))


def with_folder_period(files, path_col: str = "path"):
    """Add ``folder_start``, ``folder_day`` and ``folder_hour`` to a manifest DataFrame."""
    return files.withColumns(
        {
            "folder_start": folder_start(path_col),
            "folder_day": folder_day(path_col),
            "folder_hour": folder_hour(path_col),
        }
    )
