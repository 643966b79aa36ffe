"""Normalisation of indicator text: addresses, CVE ids and attribute values.

All helpers return Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute types whose values are case-insensitive: addresses, host names, hashes, mail.
LOWER_CASE_TYPES = ("ip-src", "ip-dst", "domain", "hostname", "md5", "sha256", "email-src")
# Attribute types whose values are CVE ids, compared upper-cased.
UPPER_CASE_TYPES = ("vulnerability",)
# Attribute types that name an IP address.
IP_TYPES = ("ip-src", "ip-dst")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_norm(c: str | Column) -> Column:
    """An address with surrounding blanks removed and letters lower-cased."""
    return F.lower(F.trim(_col(c)))


def cve_norm(c: str | Column) -> Column:
    """A CVE id with surrounding blanks removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


def value_norm(attr_type: str | Column, value: str | Column) -> Column:
    """Normalise an attribute value according to its type.

    Blanks are always trimmed; network and hash values are lower-cased, CVE ids
    upper-cased and anything else kept as given.
    """
    t, v = _col(attr_type), F.trim(_col(value))
    return (
        F.when(t.isin(*LOWER_CASE_TYPES), F.lower(v))
        .when(t.isin(*UPPER_CASE_TYPES), F.upper(v))
        .otherwise(v)
    )
