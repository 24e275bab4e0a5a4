"""Parsing helpers for EPCIS payload fields and times.

All derived dates and hours are computed from epoch arithmetic, so they are
UTC regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with an offset ('Z' or +hh:mm) and optional fraction of up to 6 digits.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def urn_tail(urn: Column | str) -> Column:
    """Text after the URN's last colon.

    A URN without a colon gives the whole text, one ending in a colon gives
    '', and a null or empty URN gives null.
    """
    return F.substring_index(F.nullif(_col(urn), F.lit("")), ":", -1)


def first_epc(epc_list: Column | str) -> Column:
    """First EPC of the list, null for a null or empty list (never an error)."""
    return F.get(_col(epc_list), 0)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset as a UTC instant; null when unparseable."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR)


def utc_day_start(d: Column | str) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)
