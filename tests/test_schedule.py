"""The scheduled run: one at a time, and a stale feed stops the build."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from scantrail.config import BuildConfig
from scantrail.jobs.pipelines import hourly_scheduled_run
from scantrail.operators import governance
from scantrail.operators.quality import QualityCheckFailed
from scantrail.plans import ingest
from scantrail.plans.model import Sources
from scantrail.plans.schedule import RUNS, RunInProgress, StaleSource, exclusive_run, scheduled_run
from scantrail.plans.store import CursorStore, TableStore, warehouse_root
from scantrail.plans.warehouse import HistoryLost, build_models, report_history


def test_second_run_is_refused_while_one_holds_the_lock(spark, sf_small):
    store = TableStore(spark, warehouse_root(spark))
    os.makedirs(store.root.removeprefix("file:"), exist_ok=True)
    lock = os.path.join(store.root.removeprefix("file:"), "_run.lock")
    open(lock, "w").close()
    with pytest.raises(RunInProgress):
        scheduled_run(store, Sources(spark, sf_small), BuildConfig())
    assert not store.exists(ingest.RAW_SCANS)


def test_stale_feed_stops_before_modelling(spark, sf_small):
    store = TableStore(spark, warehouse_root(spark))
    late = BuildConfig(as_of=dt.datetime(2027, 3, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(StaleSource):
        scheduled_run(store, Sources(spark, sf_small), late)
    assert store.exists(ingest.RAW_SCANS)
    assert not store.exists("fct_parcel_scan")
    # The lock is released after the failed run.
    report = hourly_scheduled_run(spark, sf_small, warehouse=store.root).collect()
    assert len(report) == 81 and {r.gate_status for r in report} == {"pass"}
    # A later run resumes from the cursor, stores its report and fails by check name.
    cursor = CursorStore(store).latest()
    assert cursor[0] == 1 and cursor[1] > 0
    broken = BuildConfig(max_quarantine_rate=-1.0)
    with pytest.raises(QualityCheckFailed, match="check_quarantine_rate") as failure:
        scheduled_run(store, Sources(spark, sf_small), broken)
    assert CursorStore(store).latest() == cursor
    stored = store.read("quality_report").where("status = 'fail'").collect()
    assert sorted(r.check for r in stored) == sorted(failure.value.failed)


def test_a_crashed_runs_lock_expires(spark):
    store = TableStore(spark, warehouse_root(spark))
    root = store.root.removeprefix("file:")
    os.makedirs(root)
    lock = os.path.join(root, "_run.lock")
    open(lock, "w").close()
    with pytest.raises(RunInProgress), exclusive_run(store):
        pass
    old = time.time() - 13 * 3600
    os.utime(lock, (old, old))
    with exclusive_run(store):
        assert os.path.exists(lock)
        with pytest.raises(RunInProgress), exclusive_run(store):
            pass
    assert not os.path.exists(lock)


def test_expired_raw_rows_stay_modelled(spark, sf_small):
    """A first run builds all history. Raw rows then expire, and the next run still
    has every older event day, parcel and delivery."""
    store = TableStore(spark, warehouse_root(spark))
    first, second = (dt.datetime(2026, 8, day, tzinfo=dt.timezone.utc) for day in (10, 17))
    scheduled_run(store, Sources(spark, sf_small, before=first), BuildConfig(as_of=first), fail_on_checks=False)

    def rows(name: str, *columns: str) -> set:
        return {tuple(r) for r in store.read(name).select(*columns).collect()}

    fact = rows("fct_parcel_scan", "event_id", "event_date")
    parcels, journeys = rows("dim_parcel", "parcel_id"), rows("fct_parcel_journey", "parcel_id")
    cutoff = dt.date(2026, 7, 20)
    for name in ingest.RAW_TABLES:
        store.clear_partitions(name, ingest.LANDED_DATE, governance.expired_partitions(store.read(name), cutoff))
    assert store.read(ingest.RAW_SCANS).count() < len(fact)
    with pytest.raises(HistoryLost, match="2026-06-0"):
        build_models(store, BuildConfig(as_of=second))

    report = scheduled_run(store, Sources(spark, sf_small, before=second), BuildConfig(as_of=second), fail_on_checks=False)
    failures = {r.check: r.failures for r in report.collect()}
    assert failures["check_fact_covers_landed"] >= 0 and failures["check_scanned_have_journeys"] == 0
    kept = {row for row in fact if row[1] < dt.date(2026, 8, 10)}
    later = rows("fct_parcel_scan", "event_id", "event_date")
    assert kept <= later and max(day for _, day in later) > dt.date(2026, 8, 10)
    assert parcels <= rows("dim_parcel", "parcel_id") and journeys <= rows("fct_parcel_journey", "parcel_id")
    runs = store.read(RUNS).orderBy("run_no").collect()
    assert [r.run_no for r in runs] == [1, 2] and runs[1].since_offset == runs[0].next_cursor
    assert runs[1].fact_rows == len(later) and "check_raw_covers_history" in runs[1].failed_checks
    history = report_history(store).where("check_name = 'check_raw_covers_history'").orderBy("built_at").collect()
    assert [(r.failures, r.change) for r in history] == [(0, None), (1, 1)]
