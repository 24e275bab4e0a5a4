"""Builds: staging, dimensions, facts, journey, mart, then every check.

Each modelled table is written once and later layers read the written
copy, which cuts the lineage between layers: a lost executor recomputes
from the nearest stored table, not from the landed feed. Staged scans and the
scan fact are partitioned by event day, the fact clustered by (parcel_id,
biz_step__fk) within each day's files, so day filters prune partitions and
parcel lookups skip row groups by min/max.

Modelled tables outlive the raw rows that they came from. A recent build
replaces only some event days of the scans and keeps dimension rows whose raw
record has expired; a full build is refused once raw lacks a scan that the
stored fact holds.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.audit import audit_columns
from scantrail.operators import facts, quality
from scantrail.plans import ingest
from scantrail.operators.staging import STG_SCAN_COLUMNS, stage_scan_events
from scantrail.plans.concurrent import run_all
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore

log = logging.getLogger(__name__)

FACT_PARTITION = "event_date"
FACT_CLUSTER = ("parcel_id", "biz_step__fk")

# Table: its layer and, where rows must outlive their raw record, its key.
MODELS = {
    "stg_scan_events": ("staging", None),
    "stg_parcels": ("staging", "parcel_id"),
    "stg_locations": ("staging", "location_gln"),
    "stg_quarantine": ("staging", "quarantine_key"),
    "dim_date": ("core", None),
    "dim_location": ("core", "location__sk"),
    "dim_biz_step": ("core", None),
    "dim_merchant": ("core", "merchant__sk"),
    "dim_parcel": ("core", "parcel__sk"),
    "fct_parcel_scan": ("core", None),
    "fct_parcel_journey": ("core", None),
    "service_performance_daily": ("marts", None),
}

REPORT = "quality_report"
HISTORY = "quality_report_history"


class HistoryLost(RuntimeError):
    """Raised when a full build would drop scans whose raw rows have expired."""


@dataclass
class BuildResult:
    store: TableStore
    report: DataFrame | None
    failed: list[str]

    @property
    def ok(self) -> bool:
        return not self.failed


def stored_model(store: TableStore, cfg: BuildConfig) -> Model:
    """A model whose raw layer is the stored raw tables."""
    return Model(
        store.spark,
        cfg,
        raw_scans=store.read(ingest.RAW_SCANS, merge_schema=True),
        quarantine=store.read(ingest.RAW_QUARANTINE),
        raw_parcels=store.read(ingest.RAW_PARCELS),
        raw_locations=store.read(ingest.RAW_LOCATIONS),
        steps=store.read(ingest.REF_STEPS),
    )


def write_model(store: TableStore, name: str, df: DataFrame, cfg: BuildConfig, **kwargs) -> DataFrame:
    store.write(name, audit_columns(df, MODELS[name][0], name, cfg), **kwargs)
    return store.read(name)


def update_model(store: TableStore, name: str, df: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Write a table anew, but keep stored rows whose key ``df`` no longer has."""
    layer, key = MODELS[name]
    rows = audit_columns(df, layer, name, cfg)
    if key and store.exists(name):
        expired = store.read(name).join(df.select(key), key, "left_anti")
        rows = store.stage(rows.unionByName(expired, allowMissingColumns=True))
    store.write(name, rows)
    return store.read(name)


def refuse_losing_history(store: TableStore, raw_scans: DataFrame) -> None:
    """A full build takes the scan fact from raw alone, so raw must still hold every
    scan of the stored fact."""
    if store.exists("fct_parcel_scan"):
        lost = store.read("fct_parcel_scan").join(raw_scans.select("event_id"), "event_id", "left_anti")
        days = [r.event_date.isoformat() for r in lost.select("event_date").distinct().orderBy("event_date").limit(5).collect()]
        if days:
            raise HistoryLost(f"raw scans no longer cover the stored history (first days: {', '.join(days)}); build recent days only")


def build_models(
    store: TableStore, cfg: BuildConfig, days: Sequence[dt.date] | None = None, model: Model | None = None
) -> dict[str, DataFrame]:
    """Write staging, dimensions, facts and mart from the stored raw tables, or from the
    raw layer of ``model``.

    With ``days``, only these event days of the staged scans and the scan fact are
    replaced; all else follows from the stored tables and so keeps what raw has lost.
    Returns the stored tables, read back, keyed by name.
    """
    m = model or stored_model(store, cfg)
    write = write_model if days is None else update_model
    if days is None:
        refuse_losing_history(store, m.raw_scans)

    def scans(name: str, rows: DataFrame, sort_within: Sequence[str] = (), rearrange: bool = True) -> DataFrame:
        if days is None:
            return write_model(
                store, name, rows, cfg, partition_by=[FACT_PARTITION], sort_within=sort_within, rearrange=rearrange
            )
        replaced = audit_columns(rows.filter(F.col(FACT_PARTITION).isin(*days)), MODELS[name][0], name, cfg)
        store.replace_partitions(name, replaced, FACT_PARTITION, days, sort_within=sort_within)
        return store.read(name)

    staging_layer: dict[str, Callable[[], DataFrame]] = {
        "stg_scan_events": lambda: scans("stg_scan_events", stage_scan_events(within_days(m.raw_scans, days))),
        "stg_parcels": lambda: write(store, "stg_parcels", m.stg_parcels, cfg),
        "stg_locations": lambda: write(store, "stg_locations", m.stg_locations, cfg),
        "stg_quarantine": lambda: write(store, "stg_quarantine", m.stg_quarantine, cfg),
    }
    out = run_all(staging_layer)
    staged = out["stg_scan_events"].select(*STG_SCAN_COLUMNS)
    fact = facts.fct_parcel_scan(staged, cfg.key_salt, cfg.history_floor)
    model_layer = {
        "dim_date": lambda: write_model(store, "dim_date", m.dim_date.coalesce(1), cfg),
        "dim_location": lambda: write(store, "dim_location", m.dim_location, cfg),
        "dim_biz_step": lambda: write_model(store, "dim_biz_step", m.dim_biz_step.coalesce(1), cfg),
        "dim_merchant": lambda: write(store, "dim_merchant", m.dim_merchant, cfg),
        "dim_parcel": lambda: write(store, "dim_parcel", m.dim_parcel, cfg),
        # Staged scans already lie by event day.
        "fct_parcel_scan": lambda: scans("fct_parcel_scan", fact, FACT_CLUSTER, rearrange=False),
    }
    out.update(run_all(model_layer))
    milestones = facts.parcel_milestones(
        out["fct_parcel_scan"], out["dim_biz_step"], out["dim_location"], cfg.history_floor
    )
    journey = facts.fct_parcel_journey(out["dim_parcel"].select(*DIM_PARCEL_COLUMNS), milestones, cfg.key_salt)
    out["fct_parcel_journey"] = write_model(store, "fct_parcel_journey", journey, cfg)
    mart = facts.service_performance_daily(
        out["fct_parcel_journey"].select(*facts.JOURNEY_COLUMNS), out["dim_location"], cfg.key_salt
    )
    out["service_performance_daily"] = write_model(store, "service_performance_daily", mart, cfg)
    return out


def within_days(raw_scans: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """Raw scans from the first to the last of ``days``, by a filter that reaches the files."""
    if not days:
        return raw_scans
    start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    return raw_scans.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))


DIM_PARCEL_COLUMNS = (
    "parcel__sk",
    "merchant__fk",
    "origin_location__fk",
    "destination_location__fk",
    "parcel_id",
    "service_level",
    "weight_kg",
    "weight_band",
    "origin_gln",
    "destination_gln",
    "promised_delivery_ts",
)


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    tables = {name: store.read(name) for name in MODELS}
    tables["raw_scan_events"] = store.read(ingest.RAW_SCANS, merge_schema=True)
    tables["raw_scan_events_quarantine"] = store.read(ingest.RAW_QUARANTINE)
    return tables


def run_checks(store: TableStore, cfg: BuildConfig, history: TableStore | None = None) -> tuple[DataFrame, list[str]]:
    """Run all 81 checks over the stored tables; write and return the report.

    The report also joins the history of reports, in this warehouse or in ``history``,
    as that of the build at ``cfg.as_of``. A build that is repeated replaces its own rows.
    """
    tables = stored_tables(store)
    singular = quality.singular_checks(tables, cfg.history_floor, cfg.max_quarantine_rate, cfg.lost_parcel_days)
    store.write(REPORT, quality.quality_report(tables, singular).coalesce(1))
    report = store.read(REPORT)
    build = f"build-{cfg.as_of:%Y%m%dT%H%M%S}"
    dated = report.select(F.lit(build).alias("build"), F.lit(cfg.as_of).cast("timestamp").alias("built_at"), *report.columns)
    (history or store).replace_partitions(HISTORY, dated, "build", [build])
    return report, quality.failed_checks(report)


def report_history(store: TableStore) -> DataFrame:
    """Failures of every check in every build, and their change since the build before."""
    in_order = Window.partitionBy("check").orderBy("built_at")
    return store.read(HISTORY).select(
        "built_at",
        F.col("check").alias("check_name"),
        "failures",
        (F.col("failures") - F.lag("failures").over(in_order)).alias("change"),
    )


def build_warehouse(
    store: TableStore,
    sources: Sources,
    cfg: BuildConfig,
    run_tests: bool = True,
    raise_on_failure: bool = False,
    history: TableStore | None = None,
) -> BuildResult:
    """Load the raw tables, build every model, then run the checks.

    Failing checks mark the run failed by name (``BuildResult.failed``, and
    the stored reports); they do not alter the tables already written. With
    ``raise_on_failure`` the run ends with ``QualityCheckFailed`` naming them.
    """
    run_all(
        {
            "scans": lambda: ingest.ingest_scan_load(store, sources.scan_feed, cfg),
            "master": lambda: ingest.load_master_tables(
                store, sources.parcel_feed, sources.location_feed, sources.step_vocabulary
            ),
        }
    )
    build_models(store, cfg)
    if not run_tests:
        return BuildResult(store, None, [])
    report, failed = run_checks(store, cfg, history)
    if failed:
        log.warning("build %s failed checks: %s", cfg.run_id, ", ".join(failed))
        if raise_on_failure:
            raise quality.QualityCheckFailed(failed)
    return BuildResult(store, report, failed)
