"""Day-level refresh, backfill, schema sync, partitioned writes, expiry."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.audit import AUDIT_COLUMNS
from scantrail.operators import facts, governance
from scantrail.plans import ingest, maintenance, warehouse
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, layout, warehouse_root
from tests.test_contract import feed

UTC = dt.timezone.utc
CFG = BuildConfig()


def new_store(spark) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def test_refresh_replaces_window_days_and_clears_emptied_ones(spark):
    store = new_store(spark)
    cfg = CFG.with_(as_of=dt.datetime(2026, 6, 10, tzinfo=UTC), lookback_days=2)
    old = feed(
        spark,
        {"feed_offset": 1, "event_id": "a", "event_time": "2026-06-05T10:00:00Z"},
        {"feed_offset": 2, "event_id": "b", "event_time": "2026-06-09T10:00:00Z"},
        {"feed_offset": 3, "event_id": "c", "event_time": "2026-06-02T10:00:00Z"},
    )
    raw_old = Model(spark, cfg, scan_feed=old).raw_scans
    maintenance.write_partitioned_fact(store, maintenance.fact_rows(raw_old, cfg))
    # b is corrected to a day outside the window, a new late scan d lands for an old day.
    new = feed(
        spark,
        {"feed_offset": 1, "event_id": "a", "event_time": "2026-06-05T10:00:00Z"},
        {"feed_offset": 4, "event_id": "b", "event_time": "2026-06-03T10:00:00Z"},
        {"feed_offset": 3, "event_id": "c", "event_time": "2026-06-02T10:00:00Z"},
        {"feed_offset": 5, "event_id": "d", "event_time": "2026-06-10T11:00:00Z"},
        {"feed_offset": 6, "event_id": "e", "event_time": "2026-06-04T11:00:00Z"},
    )
    raw_new = Model(spark, cfg, scan_feed=new).raw_scans
    days = maintenance.refresh_recent_days(store, raw_new, cfg)
    assert days == [dt.date(2026, 6, 8), dt.date(2026, 6, 9), dt.date(2026, 6, 10)]
    got = {(r.event_id, r.event_date.isoformat()) for r in store.read(maintenance.FACT).collect()}
    assert got == {("a", "2026-06-05"), ("c", "2026-06-02"), ("d", "2026-06-10")}
    # Backfill repairs the older days.
    maintenance.refresh_event_days(store, raw_new, cfg, dt.date(2026, 6, 1), dt.date(2026, 6, 8))
    got = {r.event_id for r in store.read(maintenance.FACT).collect()}
    assert got == {"a", "b", "c", "d", "e"}


def test_partitioned_fact_is_clustered_and_equal(spark, sf_small):
    store = new_store(spark)
    fact = Model.from_sources(Sources(spark, sf_small), CFG).scan_fact
    maintenance.write_partitioned_fact(store, fact)
    path = store.path(maintenance.FACT)
    assert all(d.startswith("event_date=") for d in os.listdir(path) if not d.startswith(("_", ".")))
    stored = store.read(maintenance.FACT).select(*facts.SCAN_FACT_COLUMNS)
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    day = sorted(d for d in os.listdir(path) if d.startswith("event_date="))[0]
    part = spark.read.parquet(os.path.join(path, day))
    keys = [(r.parcel_id, r.biz_step__fk) for r in part.select("parcel_id", "biz_step__fk").collect()]
    files = {r[0] for r in part.select(F.input_file_name()).collect()}
    if len(files) == 1:
        assert keys == sorted(keys)


def test_schema_sync_adds_nulls_and_drops_removed(spark, sf_small):
    store = new_store(spark)
    fact = Model.from_sources(Sources(spark, sf_small), CFG).scan_fact
    cut = dt.date(2026, 7, 1)
    legacy = fact.filter(F.col("event_date") < cut).drop("capture_lag_hours").withColumn("legacy_flag", F.lit(True))
    maintenance.write_partitioned_fact(store, legacy)
    current = fact.filter(F.col("event_date") >= cut)
    days = sorted(r[0] for r in current.select("event_date").distinct().collect())
    maintenance.write_partitioned_fact(store, current, days)
    assert maintenance.sync_stored_fact(store, fact.schema)
    stored = store.read(maintenance.FACT, merge_schema=True)
    assert sorted(stored.columns) == sorted(facts.SCAN_FACT_COLUMNS)
    assert stored.filter((F.col("event_date") < cut) & F.col("capture_lag_hours").isNotNull()).count() == 0
    assert stored.filter(F.col("event_date") >= cut).select(*facts.SCAN_FACT_COLUMNS).exceptAll(current).count() == 0
    assert not maintenance.sync_stored_fact(store, fact.schema)


def test_expiry_drops_landing_days_and_history_check_notices(spark, sf_small):
    store = new_store(spark)
    src = Sources(spark, sf_small)
    ingest.ingest_scan_load(store, src.scan_feed, CFG)
    cutoff = governance.retention_cutoff(dt.date(2026, 9, 30), 90)
    assert cutoff == dt.date(2026, 7, 2)
    raw = store.read(ingest.RAW_SCANS)
    before, kept = raw.count(), raw.filter(F.col("landed_date") >= cutoff).count()
    store.clear_partitions(ingest.RAW_SCANS, "landed_date", governance.expired_partitions(raw, cutoff))
    assert store.read(ingest.RAW_SCANS).count() == kept < before
    from scantrail.operators.quality import check_raw_covers_history

    fact = Model.from_sources(src, CFG).scan_fact
    assert check_raw_covers_history(store.read(ingest.RAW_SCANS), fact, CFG.history_floor).count() == 1


def test_full_build_twice_gives_the_same_tables(spark, sf_small):
    store = new_store(spark)
    src = Sources(spark, sf_small)
    first = warehouse.build_warehouse(store, src, CFG)
    mart1 = sorted(tuple(r) for r in store.read("service_performance_daily").collect())
    journey1 = sorted(tuple(r) for r in store.read("fct_parcel_journey").collect())
    second = warehouse.build_warehouse(store, src, CFG)
    assert sorted(tuple(r) for r in store.read("service_performance_daily").collect()) == mart1
    assert sorted(tuple(r) for r in store.read("fct_parcel_journey").collect()) == journey1
    assert first.failed == second.failed and "check_milestone_order" in first.failed
    audit = store.read("dim_location").select("model_path", "invocation_id").distinct().collect()
    assert [tuple(a) for a in audit] == [("dwh:core:dim_location", CFG.run_id)]
    assert store.read("stg_parcels").select("loaded_at").distinct().first().loaded_at is not None
    maintenance.rebuild_descendants(store, warehouse.stored_model(store, CFG), CFG)
    for name in ("fct_parcel_journey", "service_performance_daily"):
        assert set(AUDIT_COLUMNS) <= set(store.read(name).columns)


def test_table_without_rows_keeps_its_columns(spark):
    store = TableStore(spark, warehouse_root(spark))
    rows = spark.createDataFrame([("a", 1)], "id string, day int")
    store.write("clean", rows.limit(0), partition_by=["day"])
    store.write("expired", rows, partition_by=["day"])
    store.clear_partitions("expired", "day", [1])
    for name in ("clean", "expired"):
        table = store.read(name)
        assert set(table.columns) == {"id", "day"} and table.count() == 0


def test_fact_keys_are_made_after_the_shuffle(spark, sf_small):
    scans = maintenance.fact_scans(Model.from_sources(Sources(spark, sf_small), CFG).raw_scans, CFG)
    laid = layout(scans, ["event_date"], maintenance.FACT_CLUSTER, complete=maintenance.keyed_scans(CFG))
    plan = laid._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan[: plan.index("RebalancePartitions")]
    assert "md5" not in plan[plan.index("RebalancePartitions") :]
