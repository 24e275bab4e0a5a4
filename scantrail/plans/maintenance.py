"""Incremental maintenance of the stored scan fact and its descendants.

- ``refresh_event_days``: replace whole event days of the fact (the routine
  refresh covers the current day and the lookback before it); one
  date-range filter and one dynamic partition overwrite, no per-day loop.
  Days in the window that end with no rows are cleared.
- ``rebuild_descendants``: milestones, journey and mart are always rebuilt
  in full from the stored fact, so a corrected promise reaches
  ``is_on_time`` even without a new scan.
- ``sync_fact_schema``: bring stored days to the current column set.
- ``write_partitioned_fact``: partitioned by day, clustered within files.
- ``merge_changed_journeys``: recompute only parcels whose scans or master
  record changed and merge them into the stored journey by parcel id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scantrail.config import BuildConfig
from scantrail.functions.audit import audit_columns
from scantrail.operators import facts, staging
from scantrail.plans.model import Model
from scantrail.plans.store import TableStore
from scantrail.plans.warehouse import within_days, write_model

FACT = "fct_parcel_scan"
FACT_PARTITION = "event_date"
FACT_CLUSTER = ("parcel_id", "biz_step__fk")


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Days in [start, end)."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def lookback_window(as_of: dt.date | dt.datetime, lookback_days: int) -> tuple[dt.date, dt.date]:
    """[as_of - lookback, as_of + 1 day): the current event day and the ones before it."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return day - dt.timedelta(days=lookback_days), day + dt.timedelta(days=1)


def fact_rows(raw_scans: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Scan fact rows built from raw scans."""
    return facts.fct_parcel_scan(staging.stage_scan_events(raw_scans), cfg.key_salt, cfg.history_floor)


def fact_scans(raw_scans: DataFrame, cfg: BuildConfig, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Staged scans that the fact holds; with ``days``, those from the first to the last of them."""
    scans = staging.stage_scan_events(within_days(raw_scans, days))
    return scans.filter(F.col(FACT_PARTITION) >= F.lit(cfg.history_floor))


def keyed_scans(cfg: BuildConfig, audited: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Makes fact rows of ``fact_scans``.

    A fact row's five keys are hashes of its scan's own columns and most of its size, so
    scans are shuffled to their day first and get their keys there.
    """

    def keyed(scans: DataFrame) -> DataFrame:
        fact = facts.fct_parcel_scan(scans, cfg.key_salt, cfg.history_floor)
        return audit_columns(fact, "core", FACT, cfg) if audited else fact

    return keyed


def write_fact_of(
    store: TableStore, raw_scans: DataFrame, cfg: BuildConfig, days: Sequence[dt.date] | None = None,
    name: str = FACT, audited: bool = True,
) -> None:
    """Build the scan fact, or only its event ``days``, from raw scans and store it."""
    write_partitioned_fact(store, fact_scans(raw_scans, cfg, days), days, name, keyed_scans(cfg, audited))


def write_partitioned_fact(
    store: TableStore, fact: DataFrame, days: Sequence[dt.date] | None = None, name: str = FACT,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Store the fact partitioned by event day, rows ordered by
    (parcel_id, biz_step__fk) within each day's files.

    With ``days``, exactly those days are replaced (a listed day with no
    rows is emptied) and all others stay; without, the table is replaced.
    ``complete`` makes fact rows of what ``fact`` holds.
    """
    if days is None:
        store.write(name, fact, partition_by=[FACT_PARTITION], sort_within=FACT_CLUSTER, complete=complete)
    else:
        store.replace_partitions(name, fact, FACT_PARTITION, days, sort_within=FACT_CLUSTER, complete=complete)


def refresh_event_days(
    store: TableStore, raw_scans: DataFrame, cfg: BuildConfig, start: dt.date, end: dt.date, name: str = FACT
) -> list[dt.date]:
    """Replace event days in [start, end) of the stored fact from raw scans.

    A later arrival for a day outside the range stays missing until that day
    is backfilled; ``check_fact_covers_landed`` reports it.
    """
    start = max(start, cfg.history_floor)
    days = day_range(start, end)
    if not days:
        return []
    write_fact_of(store, raw_scans, cfg, days, name)
    return days


def refresh_recent_days(store: TableStore, raw_scans: DataFrame, cfg: BuildConfig, name: str = FACT) -> list[dt.date]:
    """The routine refresh: the run's event day and the lookback days before it."""
    start, end = lookback_window(cfg.as_of, cfg.lookback_days)
    return refresh_event_days(store, raw_scans, cfg, start, end, name)


def backfill_range(
    store: TableStore, raw_scans: DataFrame, model: Model, cfg: BuildConfig, start: dt.date, end: dt.date
) -> list[dt.date]:
    """Rebuild event days in [start, end) of the fact, then milestones,
    journey and mart in full. No checks run."""
    days = refresh_event_days(store, raw_scans, cfg, start, end)
    rebuild_descendants(store, model, cfg)
    return days


def rebuild_descendants(store: TableStore, model: Model, cfg: BuildConfig) -> dict[str, DataFrame]:
    """Rebuild milestones, journey and mart in full from the stored fact."""
    fact = store.read(FACT).select(*facts.SCAN_FACT_COLUMNS)
    m = Model(
        store.spark,
        cfg,
        scan_fact=fact,
        raw_parcels=model.raw_parcels,
        raw_locations=model.raw_locations,
        steps=model.steps,
    )
    store.write("parcel_milestones", m.milestones)
    milestones = store.read("parcel_milestones")
    journey = write_model(
        store, "fct_parcel_journey", facts.fct_parcel_journey(m.dim_parcel, milestones, cfg.key_salt), cfg
    )
    mart = facts.service_performance_daily(journey.select(*facts.JOURNEY_COLUMNS), m.dim_location, cfg.key_salt)
    return {
        "parcel_milestones": milestones,
        "fct_parcel_journey": journey,
        "service_performance_daily": write_model(store, "service_performance_daily", mart, cfg),
    }


def sync_fact_schema(stored: DataFrame, current_schema: T.StructType) -> DataFrame:
    """The stored rows in the current column set and order: new columns read
    as typed nulls, removed columns are dropped."""
    present = set(stored.columns)
    cols = []
    for field in current_schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return stored.select(*cols)


def changed_parcels(
    old_raw: DataFrame, new_raw: DataFrame, old_parcels: DataFrame, new_parcels: DataFrame
) -> DataFrame:
    """Parcel ids whose scans or master record differ between two states.

    A scan is new or replaced when its (event_id, feed_offset, landed_at)
    is absent from the old raw table; the parcel of its old version counts
    too, since it loses that scan. Master changes compare whole rows.
    """
    scan_sig = ["event_id", "feed_offset", "landed_at"]
    new_versions = new_raw.select(*scan_sig, "parcel_id").join(old_raw.select(*scan_sig), scan_sig, "left_anti")
    touched_events = new_versions.select("event_id")
    old_side = old_raw.select("event_id", "parcel_id").join(touched_events, "event_id", "left_semi")
    master_cols = [c for c in new_parcels.columns if c != "landed_at"]
    master_changed = new_parcels.select(*master_cols).exceptAll(old_parcels.select(*master_cols)).select("parcel_id")
    return (
        new_versions.select("parcel_id")
        .unionByName(old_side.select("parcel_id"))
        .unionByName(master_changed)
        .distinct()
    )


def merge_changed_journeys(stored_journey: DataFrame, model: Model, changed: DataFrame) -> DataFrame:
    """The stored journey with the changed parcels recomputed from ``model``.

    Recomputing a parcel needs all of its scans, so the fact and parcel
    dimension are semi-joined to the changed ids before the milestone
    aggregate; other journeys are carried over untouched.
    """
    keys = changed.select("parcel_id")
    fact = model.scan_fact.join(keys, "parcel_id", "left_semi")
    parcels = model.dim_parcel.join(keys, "parcel_id", "left_semi")
    milestones = facts.parcel_milestones(fact, model.dim_biz_step, model.dim_location, model.cfg.history_floor)
    fresh = facts.fct_parcel_journey(parcels, milestones, model.cfg.key_salt)
    kept = stored_journey.join(keys, "parcel_id", "left_anti")
    return kept.unionByName(fresh.select(*stored_journey.columns))


def sync_stored_fact(store: TableStore, current_schema: T.StructType, name: str = FACT) -> bool:
    """Bring the stored fact to ``current_schema`` when its column set differs.

    New columns are typed nulls in the days written before them; removed
    columns are dropped. Parquet cannot drop a column in place, so every day
    is rewritten once, without a shuffle; returns whether a rewrite happened.
    """
    stored = store.read(name, merge_schema=True)
    # Compared as sets: a partitioned read lists the partition column last.
    if {(f.name, f.dataType) for f in stored.schema.fields} == {(f.name, f.dataType) for f in current_schema.fields}:
        return False
    days = [row[0] for row in stored.select(FACT_PARTITION).distinct().collect()]
    synced = sync_fact_schema(stored, current_schema)
    store.replace_partitions(
        name, synced, FACT_PARTITION, days, sort_within=FACT_CLUSTER, filled=days, rearrange=False
    )
    return True


def repair_late_scans(store: TableStore, raw_scans: DataFrame, model: Model, cfg: BuildConfig) -> DataFrame:
    """Backfill exactly the event days holding landed scans the fact lacks.

    Finds them with ``check_fact_covers_landed``, replaces those days from
    raw, rebuilds journey and mart, and re-runs the check, which must then
    be empty. Returns (event_date, scans_added) per repaired day.
    """
    from scantrail.operators.quality import check_fact_covers_landed

    before = store.stage(store.read(FACT).select("event_id", "event_date"))
    missing = check_fact_covers_landed(raw_scans, store.read(FACT), cfg.history_floor)
    days = sorted(r[0] for r in missing.select("event_date").distinct().collect())
    if days:
        write_fact_of(store, raw_scans, cfg, days)
        rebuild_descendants(store, model, cfg)
    if check_fact_covers_landed(raw_scans, store.read(FACT), cfg.history_floor).limit(1).count():
        raise RuntimeError("the scan fact still lacks landed scans after the backfill")
    after = store.read(FACT).select("event_id", "event_date").filter(F.col(FACT_PARTITION).isin(*days)) if days else None
    schema = "event_date date, scans_added bigint"
    if after is None:
        return store.spark.createDataFrame([], schema)
    return (
        after.join(before, ["event_id", "event_date"], "left_anti")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).cast("long").alias("scans_added"))
    )

