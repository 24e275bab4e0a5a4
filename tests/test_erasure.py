"""Erased parcels leave every stored table and stay out of later loads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators.erasure import PERSONAL
from scantrail.plans import ingest, warehouse
from scantrail.plans.erasure import erase_parcels
from scantrail.plans.model import Sources
from scantrail.plans.store import CursorStore, TableStore, warehouse_root
from tests.test_contract import feed

CFG = BuildConfig()


def test_nothing_of_a_merchant_is_left(spark, sf_small):
    store = TableStore(spark, warehouse_root(spark))
    src = Sources(spark, sf_small)
    warehouse.build_warehouse(store, src, CFG, run_tests=False)
    merchant = src.parcel_feed.agg(F.min("merchant_id")).first()[0]
    gone = src.parcel_feed.where(F.col("merchant_id") == merchant).select("parcel_id").distinct()
    numbers = [r.parcel_id for r in gone.collect()]
    mention = re.compile(r"(?<![A-Za-z0-9])(" + "|".join(numbers) + r")(?![A-Za-z0-9])")

    def mentioning():
        tables = {name: store.read(name, merge_schema=True) for name in PERSONAL if store.exists(name)}
        return {name: sum(bool(mention.search(repr(r))) for r in df.collect()) for name, df in tables.items()}

    before, mart = mentioning(), sorted(map(repr, store.read("service_performance_daily").collect()))
    sizes = {name: store.read(name).count() for name in before}
    counts = erase_parcels(store, gone)
    assert set(counts) == set(before) and before["fct_parcel_scan"] > 50
    for name, (rows, deleted, cleared) in counts.items():
        assert rows == sizes[name] and rows - deleted == store.read(name).count()
        assert deleted > 0 and (cleared > 0) == (name == ingest.RAW_SCANS)
        # A raw scan of another parcel may mention an erased one in its payload only.
        assert deleted == before[name] or name == ingest.RAW_SCANS and deleted <= before[name] <= deleted + cleared
    assert not any(mentioning().values())
    assert sorted(map(repr, store.read("service_performance_daily").collect())) == mart
    assert all(c[1:] == (0, 0) for c in erase_parcels(store, gone).values())

    # The feeds are loaded again from their start.
    CursorStore(store).commit(10**6, 0, 0)
    ingest.ingest_scan_load(store, src.scan_feed, CFG)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    assert not any(mentioning().values())
    assert store.read(ingest.RAW_SCANS).count() == sizes[ingest.RAW_SCANS] - counts[ingest.RAW_SCANS][1]


def test_mentions_in_payload_values(spark):
    """Records made up for the test."""
    store = TableStore(spark, warehouse_root(spark))
    epc = lambda number: [f"urn:epc:id:gsin:{number}"]
    rows = feed(
        spark,
        {"feed_offset": 1, "event_id": "own", "epc_list": epc("QV1XZ")},
        {"feed_offset": 2, "event_id": "scan-QV1XZ-1", "epc_list": epc("QV2XZ")},
        {"feed_offset": 3, "event_id": "notes", "epc_list": epc("QV2XZ"),
         "extra_json": '{"note": "beside QV1XZ.", "other": "aQV1XZ", "lower": "qv1xz", "tempC": "QV1XZ", "temp_c": "warm"}'},
        {"feed_offset": 4, "event_id": "behind", "epc_list": epc("QV2XZ"), "extra_json": '{"tempC": "warm", "temp_c": "QV1XZ"}'},
        {"feed_offset": 5, "event_id": "bad", "epc_list": epc("QV1XZ"), "biz_step": None},
    )
    ingest.ingest_scan_load(store, rows, CFG)
    gone = spark.createDataFrame([("QV1XZ",)], "parcel_id string")
    counts = erase_parcels(store, gone)
    assert counts[ingest.RAW_SCANS] == (4, 2, 2) and counts[ingest.RAW_QUARANTINE] == (1, 1, 0)
    left = {r.event_id: r.extras for r in store.read(ingest.RAW_SCANS).collect()}
    kept = {k: left["notes"][k] for k in ("note", "other", "lower", "tempC", "temp_c")}
    assert kept == {"note": None, "other": "aQV1XZ", "lower": "qv1xz", "tempC": None, "temp_c": None}
    assert (left["behind"]["tempC"], left["behind"]["temp_c"]) == ("warm", None)
    with pytest.raises(ValueError):
        erase_parcels(store, spark.createDataFrame([("QV 1",)], "parcel_id string"))
