"""Run configuration.

Every parameter a build needs lives in one frozen object, so no operator reads
the clock or the environment on its own: two runs with the same config over
the same inputs produce the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class BuildConfig:
    # Earliest event day the warehouse models.
    history_floor: dt.date = dt.date(2026, 6, 1)
    # Routine incremental refresh replaces the current event day and this many before it.
    lookback_days: int = 7
    # Salt mixed into every surrogate key so a tracking number cannot be re-derived.
    key_salt: str = "s"
    # Logical run date; drives the calendar spine, freshness and retention.
    as_of: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    # Newest load may quarantine at most this share of the rows it stored.
    max_quarantine_rate: float = 0.01
    # Freshness of the newest accepted scan, in hours.
    freshness_warn_hours: float = 6.0
    freshness_error_hours: float = 24.0
    # Raw rows expire this many days after they landed.
    raw_retention_days: int = 90
    # An open parcel silent this long before the newest scan counts as lost.
    lost_parcel_days: int = 14
    # Hub dwell above this many hours counts as long.
    long_dwell_hours: float = 8.0
    # Daily trend keeps days with at least this many deliveries.
    trend_min_parcels: int = 20
    # Audit identity stamped on every modelled row.
    run_id: str = "local-run"
    updated_by: str = "local"
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.key_salt:
            raise ValueError("an empty surrogate key salt is refused")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")

    def with_(self, **changes) -> "BuildConfig":
        return replace(self, **changes)
