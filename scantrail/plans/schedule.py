"""A scheduled run: ingest with retries, a freshness gate, then the build.

Runs share one lasting warehouse. Each reads only the feed rows after the last
run's cursor. The first one builds all history; later ones replace the run's event
day and the lookback days before it, so a run costs what is new, and scans whose
raw rows have expired stay modelled. What each run did is kept in ``RUNS``.

Only one run may write a warehouse at a time: the run holds a lock file in
the warehouse folder, created atomically and removed when the run ends. A lock
older than ``LOCK_HOURS`` belongs to a run that crashed and is set aside. The gate
and the build are not retried; an error-level freshness result stops the run before
anything is modelled.
"""

from __future__ import annotations

import contextlib
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import quality
from scantrail.plans import ingest, warehouse
from scantrail.plans.maintenance import day_range, lookback_window
from scantrail.plans.model import Sources
from scantrail.plans.store import TableStore

LOCK_HOURS = 12.0
RUNS = "_runs"
RUN_COLUMNS = (
    "run_no bigint, run_at timestamp, since_offset bigint, next_cursor bigint, scans_added bigint, "
    "quarantined_added bigint, freshness string, fact_rows bigint, parcels_delivered bigint, failed_checks array<string>"
)


class RunInProgress(RuntimeError):
    pass


class StaleSource(RuntimeError):
    pass


@contextlib.contextmanager
def exclusive_run(store: TableStore, name: str = "_run.lock", lock_hours: float = LOCK_HOURS):
    jvm = store.spark.sparkContext._jvm
    conf = store.spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{store.root}/{name}")
    fs = path.getFileSystem(conf)
    with contextlib.suppress(Py4JJavaError):  # no lock, or another run has just set it aside
        if fs.getFileStatus(path).getModificationTime() < (time.time() - lock_hours * 3600) * 1000:
            fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{store.root}/{name}.expired-{uuid.uuid4().hex}"))
    if not fs.createNewFile(path):
        raise RunInProgress(f"another run holds {store.root}/{name}")
    taken = fs.getFileStatus(path).getModificationTime()
    try:
        yield
    finally:
        # A run that outlives its lock leaves the next run's lock alone.
        if fs.exists(path) and fs.getFileStatus(path).getModificationTime() == taken:
            fs.delete(path, False)


def _record(store: TableStore, cfg: BuildConfig, load: ingest.LoadResult, freshness: str, failed: list[str]) -> None:
    """Add one row on this run to the history of runs."""
    built = store.exists("fct_parcel_scan")
    delivered = store.read("service_performance_daily").agg(F.sum("parcels_delivered")).first()[0] if built else 0
    row = (
        store.read(RUNS).count() + 1 if store.exists(RUNS) else 1,
        cfg.as_of,
        load.since_offset,
        load.next_offset,
        load.scans_added,
        load.quarantined_added,
        freshness,
        store.read("fct_parcel_scan").count() if built else 0,
        delivered or 0,
        failed,
    )
    store.append(RUNS, store.spark.createDataFrame([row], RUN_COLUMNS).coalesce(1))


def scheduled_run(
    store: TableStore,
    sources: Sources,
    cfg: BuildConfig,
    retries: int = 2,
    backoff_seconds: float = 1.0,
    fail_on_checks: bool = True,
) -> DataFrame:
    """Run once and return the stored quality report.

    Failing checks end the run with ``QualityCheckFailed``, which names them, after
    the report is stored. Without ``fail_on_checks`` they are only logged.
    """
    with exclusive_run(store):
        for attempt in range(retries + 1):
            try:
                load = ingest.ingest_scan_load(store, sources.scan_feed, cfg)
                ingest.load_master_tables(store, sources.parcel_feed, sources.location_feed, sources.step_vocabulary)
                break
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_seconds * (2**attempt))
        raw = store.read(ingest.RAW_SCANS, merge_schema=True)
        gate = quality.check_source_freshness(raw, cfg.as_of, cfg.freshness_warn_hours, cfg.freshness_error_hours).first()
        if gate is None or gate.status == "error":
            _record(store, cfg, load, "error", [])
            raise StaleSource(f"newest accepted scan is too old at {cfg.as_of}: {gate}")
        recent = day_range(*lookback_window(cfg.as_of, cfg.lookback_days)) if store.exists("fct_parcel_scan") else None
        warehouse.build_models(store, cfg, recent)
        report, failed = warehouse.run_checks(store, cfg)
        _record(store, cfg, load, gate.status, failed)
        if failed:
            warehouse.log.warning("scheduled run %s failed checks: %s", cfg.run_id, ", ".join(failed))
            if fail_on_checks:
                raise quality.QualityCheckFailed(failed)
        return report.withColumn("gate_status", F.lit(gate.status))
