"""End-to-end scenarios: corrected promises, merchant history, salt
rotation, split loads and roll-ups (hand-built rows are made up for the
tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, facts, quality
from scantrail.plans import ingest, warehouse
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, warehouse_root
from tests.test_contract import feed

CFG = BuildConfig()
PARCEL_SCHEMA = (
    "parcel_id string, merchant_id string, merchant_name string, merchant_segment string, merchant_tier string, "
    "service_level string, weight_kg double, origin_gln string, destination_gln string, "
    "promised_delivery_at string, snapshot_at timestamp"
)
LOC_SCHEMA = "gln string, name string, location_type string, city string, country string, snapshot_at timestamp"
T0 = dt.datetime(2026, 5, 31, 2)


def tiny_model(spark, parcel_rows):
    scans = feed(
        spark,
        {"feed_offset": 1, "event_id": "e1", "biz_step": "urn:epcglobal:cbv:bizstep:receiving",
         "disposition": "urn:epcglobal:cbv:disp:in_progress", "event_time": "2026-06-01T08:00:00Z"},
        {"feed_offset": 2, "event_id": "e2", "biz_step": "urn:epcglobal:cbv:bizstep:shipping",
         "disposition": "urn:epcglobal:cbv:disp:in_transit", "event_time": "2026-06-03T08:00:00Z"},
        {"feed_offset": 3, "event_id": "e3", "biz_step": "urn:epcglobal:cbv:bizstep:delivering",
         "disposition": "urn:epcglobal:cbv:disp:in_possession", "event_time": "2026-06-03T19:00:00Z"},
    )
    locations = spark.createDataFrame([("1234567890123", "Depot", "depot", "Town", "NL", T0)], LOC_SCHEMA)
    steps = spark.createDataFrame(
        [("receiving", "in_progress", "Collected", "origin", False, 20), ("shipping", "in_transit", "Out", "delivery", False, 50),
         ("delivering", "in_possession", "Delivered", "delivery", True, 60)],
        "biz_step string, disposition string, step_label string, step_category string, is_terminal boolean, step_sequence int",
    )
    parcels = spark.createDataFrame(parcel_rows, PARCEL_SCHEMA)
    return Model(spark, CFG, scan_feed=scans, parcel_feed=parcels, location_feed=locations, step_vocabulary=steps)


def parcel(promise, snapshot, tier="small_business", segment="books"):
    return ("QV0000000001XZ", "M1", "Shop", segment, tier, "express", 1.0, "1", "1234567890123", promise, snapshot)


def test_corrected_promise_changes_on_time_without_a_new_scan(spark):
    first = tiny_model(spark, [parcel("2026-06-03T18:00:00Z", dt.datetime(2026, 6, 1, 2))]).journey.first()
    corrected = tiny_model(
        spark,
        [parcel("2026-06-03T18:00:00Z", dt.datetime(2026, 6, 1, 2)), parcel("2026-06-04T18:00:00Z", dt.datetime(2026, 6, 2, 2))],
    ).journey.first()
    assert (first.is_on_time, corrected.is_on_time) == (False, True)
    assert first.is_first_attempt_success and first.total_transit_hours == 59.0


def test_merchant_changing_tier_stays_one_row(spark):
    m = tiny_model(
        spark,
        [parcel("2026-06-03T18:00:00Z", dt.datetime(2026, 6, 1, 2), tier="small_business"),
         ("QV0000000002XZ", "M1", "Shop", "toys", "enterprise", "standard", 2.0, "1", "1", "2026-06-09T18:00:00Z", dt.datetime(2026, 6, 5, 2))],
    )
    rows = m.dim_merchant.collect()
    assert len(rows) == 1 and rows[0].merchant_tier == "enterprise" and rows[0].merchant_segment == "toys"


def test_salt_rotation_leaves_no_orphans_and_same_metrics(spark, sf_small):
    src = Sources(spark, sf_small)
    store_s = TableStore(spark, warehouse_root(spark))
    store_t = TableStore(spark, warehouse_root(spark))
    for store, salt in ((store_s, "s"), (store_t, "t")):
        cfg = CFG.with_(key_salt=salt)
        ingest.ingest_scan_load(store, src.scan_feed, cfg)
        ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
        warehouse.build_models(store, cfg)
    tables_t = warehouse.stored_tables(store_t)
    orphans = {(r.model, r.column_name) for r in quality.relationship_report(tables_t).collect()}
    # Only the scans at GLNs absent from the location master remain, as under the old salt.
    orphans_s = {(r.model, r.column_name) for r in quality.relationship_report(warehouse.stored_tables(store_s)).collect()}
    assert orphans == orphans_s
    cols = ["delivered_date", "service_level", "parcels_delivered", "parcels_on_time", "parcels_first_attempt", "delivery_attempts"]
    mart_s = sorted(tuple(r) for r in store_s.read("service_performance_daily").select(*cols).collect())
    mart_t = sorted(tuple(r) for r in store_t.read("service_performance_daily").select(*cols).collect())
    assert mart_s == mart_t
    keys_s = store_s.read("fct_parcel_scan").select("scan__sk").limit(5).collect()
    assert not store_t.read("fct_parcel_scan").join(spark.createDataFrame(keys_s), "scan__sk").count()


def test_any_split_of_the_feed_gives_the_same_raw_rows(spark, sf_small):
    scan_feed = Sources(spark, sf_small).scan_feed
    whole = TableStore(spark, warehouse_root(spark))
    ingest.ingest_scan_load(whole, scan_feed, CFG)
    split = TableStore(spark, warehouse_root(spark))
    cut = scan_feed.approxQuantile("feed_offset", [0.4], 0.0)[0]
    ingest.ingest_scan_load(split, scan_feed.filter((F.col("feed_offset") <= cut) | F.col("feed_offset").isNull()), CFG)
    ingest.ingest_scan_load(split, scan_feed, CFG)
    cols = list(contract.RAW_SCAN_COLUMNS)
    a = sorted(tuple(r) for r in whole.read(ingest.RAW_SCANS).select(*cols).collect())
    b = sorted(tuple(r) for r in split.read(ingest.RAW_SCANS).select(*cols).collect())
    assert a == b


def test_mart_rolls_up_to_journey_totals(spark, sf_small):
    m = Model.from_sources(Sources(spark, sf_small), CFG)
    known = m.dim_location.select(F.col("location__sk").alias("destination_location__fk"))
    delivered = m.journey.filter("is_delivered").join(known, "destination_location__fk", "left_semi")
    j = delivered.agg(F.count("*"), F.count_if("is_on_time"), F.sum("delivery_attempts")).first()
    mart = m.mart.agg(F.sum("parcels_delivered"), F.sum("parcels_on_time"), F.sum("delivery_attempts")).first()
    assert tuple(j) == tuple(mart)
    assert set(facts.MART_COLUMNS) == set(m.mart.columns)
