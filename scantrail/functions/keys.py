"""Surrogate keys and durations.

Keys are computed, never looked up: a foreign key is the same hash of the same
business key, so facts can be built without joining their dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"
SEPARATOR = "|"


def surrogate_key(salt: str, *cols: Column | str) -> Column:
    """Lower-case hex MD5 of the salt and each part as text, joined by '|'.

    A null part hashes as '_null_' (``concat_ws`` alone would silently skip it
    and make ``(a, null, b)`` collide with ``(a, b)``). Dates render as
    YYYY-MM-DD. Order of the parts matters.
    """
    if not salt:
        raise ValueError("an empty surrogate key salt is refused")
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.lit(salt)]
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_TOKEN)))
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch, fractional part truncated."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole seconds over 3600, as a signed double.

    Each side is truncated to whole seconds first, so 00:00:00.9 to
    00:00:01.1 counts one second boundary crossed. Null if either side is
    null.
    """
    return (whole_seconds(end) - whole_seconds(start)).cast("double") / F.lit(3600.0)
