"""Jobs that write a warehouse and return the stored result read back.

Without a ``warehouse`` folder, a run writes into a fresh one under the
cluster's shared ``spark.checkpoint.dir`` (see ``plans.store.warehouse_root``).
Jobs that take one load only what its last run has not read yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, facts, governance, master, quality
from scantrail.operators.evolve import evolved_raw_scans
from scantrail.functions.parsing import utc_date
from scantrail.plans import archive, erasure, ingest, maintenance
from scantrail.plans import warehouse as builds
from scantrail.plans.model import Model, Sources
from scantrail.plans.replay import record_time_from_landing
from scantrail.plans.replay import replay_quarantine as replay
from scantrail.plans.store import TableStore, warehouse_root

DEFAULT = BuildConfig()
EXPIRY_AS_OF = dt.date(2026, 9, 30)
REPLAYED_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
REKEY_SALT = "t"


def new_store(spark: SparkSession, warehouse: str | None = None) -> TableStore:
    """The tables in ``warehouse``, or in a fresh folder under the shared checkpoint folder."""
    return TableStore(spark, warehouse or warehouse_root(spark))


def ingest_scan_feed(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the feed after the warehouse's cursor into the raw scan and quarantine tables."""
    store = new_store(spark, warehouse)
    ingest.ingest_scan_load(store, Sources(spark, sf_dir).scan_feed, DEFAULT)
    store.cleanup()
    return store.read(ingest.RAW_SCANS, merge_schema=True).select(*contract.RAW_SCAN_COLUMNS)


def ingest_feed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the scan feed from the landed page documents.

    Valid pages are unwrapped into event records, shaped like the row feed
    and loaded through the same cursor, contract, quarantine and merge.
    Pages that are not valid JSON contribute nothing (``unwrap_feed_pages``
    reports them). Returns the raw scans.
    """
    from scantrail.sources.pages import page_records_as_scan_feed

    store = new_store(spark)
    feed = page_records_as_scan_feed(Sources(spark, sf_dir).feed_pages)
    ingest.ingest_scan_load(store, feed, DEFAULT)
    store.cleanup()
    if not store.exists(ingest.RAW_SCANS):
        return spark.createDataFrame([], contract.RAW_SCAN_SCHEMA)
    return store.read(ingest.RAW_SCANS, merge_schema=True).select(*contract.RAW_SCAN_COLUMNS)


def build_quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored quarantine table after loading the whole feed."""
    store = new_store(spark)
    ingest.ingest_scan_load(store, Sources(spark, sf_dir).scan_feed, DEFAULT)
    store.cleanup()
    return store.read(ingest.RAW_QUARANTINE).select(*contract.QUARANTINE_COLUMNS)


def replay_quarantine(
    spark: SparkSession, sf_dir: str, warehouse: str | None = None, replayed_at: dt.datetime = REPLAYED_AT
) -> DataFrame:
    """Load the feed, then judge its quarantined records again with the landing time in
    place of a missing record time, and load those that now pass."""
    store = new_store(spark, warehouse)
    ingest.ingest_scan_load(store, Sources(spark, sf_dir).scan_feed, DEFAULT)
    return replay(store, record_time_from_landing, replayed_at)


def evolve_raw_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored raw scans with every unmapped payload key as a typed column.

    The load keeps each row's keys in a map. Columns and their types are decided
    here over the whole table, and rows without a key read null: double when every value was
    a JSON number, boolean when every one was a boolean, else text.
    """
    store = new_store(spark)
    ingest.ingest_scan_load(store, Sources(spark, sf_dir).scan_feed, DEFAULT)
    store.cleanup()
    return evolved_raw_scans(store.read(ingest.RAW_SCANS, merge_schema=True))


def load_parcel_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every parcel snapshot; one row per parcel."""
    store = new_store(spark)
    parcels = master.parse_parcel_snapshots(Sources(spark, sf_dir).parcel_feed).withColumn(
        ingest.LANDED_DATE, utc_date("landed_at")
    )
    ingest.merge_into(store, ingest.RAW_PARCELS, parcels, ["parcel_id"], ["landed_at", "promised_delivery_at", "merchant_id"])
    store.cleanup()
    return store.read(ingest.RAW_PARCELS).select(*master.RAW_PARCEL_COLUMNS)


def load_location_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every location snapshot; one row per GLN."""
    store = new_store(spark)
    locations = master.parse_location_snapshots(Sources(spark, sf_dir).location_feed).withColumn(
        ingest.LANDED_DATE, utc_date("landed_at")
    )
    ingest.merge_into(store, ingest.RAW_LOCATIONS, locations, ["gln"], ["landed_at", "name"])
    store.cleanup()
    return store.read(ingest.RAW_LOCATIONS).select(*master.RAW_LOCATION_COLUMNS)


def build_warehouse(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full build with checks; returns the stored daily scorecard."""
    store = new_store(spark, warehouse)
    builds.build_warehouse(store, Sources(spark, sf_dir), DEFAULT)
    store.cleanup()
    return store.read("service_performance_daily").select(*facts.MART_COLUMNS)


def write_partitioned_scan_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the scan fact partitioned by event day and read it back."""
    store = new_store(spark)
    m = Model.from_sources(Sources(spark, sf_dir), DEFAULT)
    maintenance.write_partitioned_fact(store, m.scan_fact)
    return store.read(maintenance.FACT).select(*facts.SCAN_FACT_COLUMNS)


def expire_raw_partitions(spark: SparkSession, sf_dir: str, as_of: dt.date = EXPIRY_AS_OF) -> DataFrame:
    """Load the four raw tables, then drop landing days older than the
    retention period; row counts per table before and after."""
    store = new_store(spark)
    src = Sources(spark, sf_dir)
    ingest.ingest_scan_load(store, src.scan_feed, DEFAULT)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    cutoff = governance.retention_cutoff(as_of, DEFAULT.raw_retention_days)
    counts = []
    for name in ingest.RAW_TABLES:
        before = store.read(name).count()
        expired = governance.expired_partitions(store.read(name), cutoff)
        if expired:
            store.clear_partitions(name, ingest.LANDED_DATE, expired)
        after = store.read(name).count()
        counts.append((name_of_raw(name), before, after))
    store.cleanup()
    return governance.expire_summary(counts, spark)


def rebuild_from_archive(
    spark: SparkSession, sf_dir: str, warehouse: str | None = None, as_of: dt.date = EXPIRY_AS_OF
) -> DataFrame:
    """Load the raw tables, archive and drop what has expired, then rebuild all history from
    both; scans of each event day, and how many of them only the archive still holds."""
    store = new_store(spark, warehouse)
    src = Sources(spark, sf_dir)
    ingest.ingest_scan_load(store, src.scan_feed, DEFAULT)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    archive.archive_expiring(store, as_of, DEFAULT.raw_retention_days)
    builds.build_models(store, DEFAULT, model=archive.whole_model(store, DEFAULT))
    store.cleanup()
    return archive.archived_scans_by_day(store)


RAW_TABLE_NAMES = {
    ingest.RAW_SCANS: "scan_events",
    ingest.RAW_QUARANTINE: "scan_events_quarantine",
    ingest.RAW_PARCELS: "parcels",
    ingest.RAW_LOCATIONS: "locations",
}


def name_of_raw(table: str) -> str:
    """The raw table's reporting name (scan_events, parcels, ...)."""
    return RAW_TABLE_NAMES[table]


def erase_merchant_parcels(
    spark: SparkSession, sf_dir: str, warehouse: str | None = None, merchant_id: str | None = None
) -> DataFrame:
    """Build the warehouse, then erase every parcel that a merchant (else the one with the
    smallest id) has in the parcel feed; what was deleted and cleared in each table."""
    store = new_store(spark, warehouse)
    src = Sources(spark, sf_dir)
    builds.build_warehouse(store, src, DEFAULT, run_tests=False)
    merchant = merchant_id or src.parcel_feed.agg(F.min("merchant_id")).first()[0]
    gone = src.parcel_feed.where(F.col("merchant_id") == merchant).select("parcel_id").distinct()
    counts = erasure.erase_parcels(store, gone)
    store.cleanup()
    shown = (*ingest.RAW_TABLES[:3], "dim_parcel", "fct_parcel_scan", "fct_parcel_journey")
    rows = [(RAW_TABLE_NAMES.get(name, name), *counts[name]) for name in shown if name in counts]
    return spark.createDataFrame(rows, erasure.SUMMARY)


def rekey_warehouse(spark: SparkSession, sf_dir: str, warehouse: str | None = None, salt: str = REKEY_SALT) -> DataFrame:
    """Rebuild every modelled table under a new key salt.

    The warehouse's scan fact, or in a new warehouse one under the old salt, is what raw
    must cover: the build is refused if a stored scan or a day of history would be lost.
    Returns the scan fact's keys under the new salt.
    """
    cfg = DEFAULT.with_(key_salt=salt)
    store = new_store(spark, warehouse)
    src = Sources(spark, sf_dir)
    ingest.ingest_scan_load(store, src.scan_feed, cfg)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    raw = store.read(ingest.RAW_SCANS)
    if not store.exists(maintenance.FACT):
        maintenance.write_fact_of(store, raw, DEFAULT, audited=False)
    if not quality.check_raw_covers_history(raw, store.read(maintenance.FACT), cfg.history_floor).isEmpty():
        raise builds.HistoryLost("raw scans do not cover the history floor; a full rekey would drop history")
    builds.build_models(store, cfg)
    store.cleanup()
    return store.read("fct_parcel_scan").select(
        "event_id", "scan__sk", "parcel__fk", "location__fk", "biz_step__fk", "date__fk"
    )


def hourly_scheduled_run(
    spark: SparkSession, sf_dir: str, warehouse: str | None = None, retries: int = 2, fail_on_checks: bool = False
) -> DataFrame:
    """One scheduled run: ingest (retried), freshness gate, then build.

    Give all runs one ``warehouse``: each then resumes from its cursor and is
    refused while another holds its lock. Returns the run's quality report; with
    ``fail_on_checks``, failing checks end the run by name once it is stored. See
    ``plans.schedule.scheduled_run``.
    """
    from scantrail.plans.schedule import scheduled_run

    store = new_store(spark, warehouse)
    report = scheduled_run(store, Sources(spark, sf_dir), DEFAULT, retries=retries, fail_on_checks=fail_on_checks)
    store.cleanup()
    return report
