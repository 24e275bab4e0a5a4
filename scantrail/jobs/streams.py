"""Streaming jobs: the scan feed read with Structured Streaming.

Each job runs the stream to completion (``availableNow``) against a fresh
warehouse under the shared checkpoint folder and returns the stored result.
The files that have landed by then are taken in one micro-batch. Master data
(parcels, locations, steps) is loaded in batch first, as the stream's reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scantrail.config import BuildConfig
from scantrail.operators import contract, facts
from scantrail.plans import ingest
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, warehouse_root
from scantrail.streaming.promise_alerts import PromiseAlerts
from scantrail.streaming.scan_stream import MART, MILESTONES, ScanStream, follow_feed, run_scan_stream

DEFAULT = BuildConfig()


def _run(spark: SparkSession, sf_dir: str, maintain: str) -> TableStore:
    store = TableStore(spark, warehouse_root(spark))
    src = Sources(spark, sf_dir)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    stream = ScanStream(
        store,
        DEFAULT,
        maintain=maintain,
        parcels=store.read(ingest.RAW_PARCELS),
        locations=store.read(ingest.RAW_LOCATIONS),
        steps=store.read(ingest.REF_STEPS),
    )
    run_scan_stream(spark, sf_dir, stream, f"{store.root}/_checkpoints/scan_stream", files_per_batch=None)
    store.cleanup()
    return store


def ingest_scan_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw scans after streaming the whole feed."""
    store = _run(spark, sf_dir, "")
    return store.read(ingest.RAW_SCANS, merge_schema=True).select(*contract.RAW_SCAN_COLUMNS)


def stream_parcel_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-parcel milestones kept current while the feed streams in."""
    store = _run(spark, sf_dir, "milestones")
    return store.read(MILESTONES).select(*facts.MILESTONE_COLUMNS)


def stream_service_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily scorecard kept current while the feed streams in."""
    store = _run(spark, sf_dir, "mart")
    return store.read(MART).select(*facts.MART_COLUMNS)


def stream_promise_alerts(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parcels whose promise passed without a delivery or return on record, alerted while
    the feed streams in. Runs on one ``warehouse`` resume where the last one stopped."""
    store = TableStore(spark, warehouse or warehouse_root(spark))
    watch = PromiseAlerts(store, Model.from_sources(Sources(spark, sf_dir), DEFAULT).stg_parcels)
    follow_feed(spark, sf_dir, watch.process, f"{store.root}/_checkpoints/promise_alerts", files_per_batch=None)
    return watch.alerts()
