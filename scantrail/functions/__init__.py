"""Column-level building blocks: keys, durations, URN and time parsing, dedup."""

from scantrail.functions.keys import duration_hours, surrogate_key
from scantrail.functions.parsing import first_epc, parse_instant, urn_tail, utc_date, utc_hour
from scantrail.functions.dedup import latest_per_key
from scantrail.functions.audit import audit_columns

__all__ = [
    "audit_columns",
    "duration_hours",
    "first_epc",
    "latest_per_key",
    "parse_instant",
    "surrogate_key",
    "urn_tail",
    "utc_date",
    "utc_hour",
]
