"""Batch ingestion: cursor, merges, replay, master data and the full build
(hand-built rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, master
from scantrail.operators.evolve import evolved_raw_scans
from scantrail.operators.merge import merge_upsert
from scantrail.plans import ingest
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, layout, warehouse_root
from tests.test_contract import feed

CFG = BuildConfig()


def new_store(spark) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def test_load_twice_changes_nothing(spark, sf_small):
    store = new_store(spark)
    src = Sources(spark, sf_small)
    first = ingest.ingest_scan_load(store, src.scan_feed, CFG)
    raw1 = sorted(tuple(r) for r in store.read(ingest.RAW_SCANS).select(*contract.RAW_SCAN_COLUMNS, "load_id").collect())
    q1 = store.read(ingest.RAW_QUARANTINE).count()
    second = ingest.ingest_scan_load(store, src.scan_feed, CFG)
    raw2 = sorted(tuple(r) for r in store.read(ingest.RAW_SCANS).select(*contract.RAW_SCAN_COLUMNS, "load_id").collect())
    assert first.rows_read > 0 and second.next_offset == first.next_offset
    assert raw1 == raw2
    assert store.read(ingest.RAW_QUARANTINE).count() == q1
    # The stored table equals the lazily planned raw layer.
    lazy = sorted(tuple(r) for r in Model.from_sources(src, CFG).raw_scans.collect())
    assert [r[:-1] for r in raw2] == lazy


def test_old_event_with_new_offset_is_ingested(spark):
    store = new_store(spark)
    ingest.ingest_scan_load(store, feed(spark, {"feed_offset": 100, "event_id": "a"}), CFG)
    late = feed(spark, {"feed_offset": 101, "event_id": "b", "event_time": "2026-05-01T00:00:00Z"})
    ingest.ingest_scan_load(store, late, CFG)
    ids = sorted(r.event_id for r in store.read(ingest.RAW_SCANS).collect())
    assert ids == ["a", "b"]


def test_replaced_row_leaves_its_old_landing_partition(spark):
    store = new_store(spark)
    day1 = dt.datetime(2026, 6, 1, 9)
    day2 = dt.datetime(2026, 6, 3, 9)
    ingest.ingest_scan_load(store, feed(spark, {"feed_offset": 1, "fetched_at": day1}), CFG)
    ingest.ingest_scan_load(store, feed(spark, {"feed_offset": 2, "fetched_at": day2}), CFG)
    rows = store.read(ingest.RAW_SCANS).collect()
    assert len(rows) == 1 and rows[0].feed_offset == 2 and rows[0].landed_date == dt.date(2026, 6, 3)


def test_spoofed_payload_keys_do_not_overwrite_owned_columns(spark):
    store = new_store(spark)
    extra = '{"parcelID": "QVFAKE", "landed_at": "2020-01-01T00:00:00Z", "sensorTempC": 7.5}'
    ingest.ingest_scan_load(store, feed(spark, {"extra_json": extra}), CFG)
    row = store.read(ingest.RAW_SCANS, merge_schema=True).first()
    assert row.parcel_id == "QV0000000001XZ" and row.landed_at.year == 2026
    promoted = evolved_raw_scans(store.read(ingest.RAW_SCANS)).first()
    assert promoted.source_parcel_id == "QVFAKE" and promoted.source_landed_at == "2020-01-01T00:00:00Z"
    assert promoted.sensor_temp_c == 7.5


def test_payload_keys_of_any_name_and_number_load(spark):
    """Keys made up for the test: dots, backticks, spaces, nothing at all, and 10,000 different ones."""
    store = new_store(spark)
    odd = {"sensor.temp": 1.5, "a`b": "tick", "two words": True, "": "no name", "x,y;{}()=": None}
    many = {f"key{i}": i for i in range(10_000)}
    first = feed(spark, {"feed_offset": 1, "event_id": "a", "extra_json": json.dumps(odd)})
    ingest.ingest_scan_load(store, first, CFG)
    typed = evolved_raw_scans(store.read(ingest.RAW_SCANS)).first().asDict()
    assert (typed["sensor.temp"], typed["a`b"], typed["two words"], typed[""]) == (1.5, "tick", True, "no name")
    ingest.ingest_scan_load(store, feed(spark, {"feed_offset": 2, "event_id": "b", "extra_json": json.dumps(many)}), CFG)
    extras = {r.event_id: r.extras for r in store.read(ingest.RAW_SCANS).collect()}
    assert extras["a"]["sensor.temp"] == "1.5" and set(many) <= set(extras["b"])


def test_unpositioned_record_is_quarantined_once(spark):
    store = new_store(spark)
    rows = feed(spark, {"feed_offset": 1}, {"feed_offset": None, "event_id": "x"})
    ingest.ingest_scan_load(store, rows, CFG)
    before = store.read(ingest.RAW_QUARANTINE).select("quarantine_key", "load_id").collect()
    result = ingest.ingest_scan_load(store, rows, CFG)
    after = store.read(ingest.RAW_QUARANTINE).select("quarantine_key", "load_id").collect()
    assert before == after and result.next_offset == 1


def test_master_load_refuses_missing_required_field(spark):
    bad = spark.createDataFrame(
        [("QV1", None, "n", None, None, "express", 1.0, "1", "2", "2026-06-02T18:00:00Z", dt.datetime(2026, 6, 1, 2))],
        "parcel_id string, merchant_id string, merchant_name string, merchant_segment string, merchant_tier string, "
        "service_level string, weight_kg double, origin_gln string, destination_gln string, "
        "promised_delivery_at string, snapshot_at timestamp",
    )
    with pytest.raises(Exception, match="merchant_id"):
        master.load_parcel_master(bad).collect()


def test_master_load_keeps_latest_snapshot_and_absent_keys(spark):
    schema = (
        "parcel_id string, merchant_id string, merchant_name string, merchant_segment string, merchant_tier string, "
        "service_level string, weight_kg double, origin_gln string, destination_gln string, "
        "promised_delivery_at string, snapshot_at timestamp"
    )
    d1, d2 = dt.datetime(2026, 6, 1, 2), dt.datetime(2026, 6, 2, 2)
    rows = [
        ("QV1", "M1", "Shop ", None, "enterprise", "Express", 1.0, "1", "2", "2026-06-02T18:00:00Z", d1),
        ("QV1", "M1", "Shop ", None, "enterprise", "Express", 1.0, "1", "2", "2026-06-03T18:00:00+00:00", d2),
        ("QV2", "M2", "Other", "x", "small_business", "standard", None, None, "2", "2026-06-04T18:00:00Z", d1),
    ]
    out = {r.parcel_id: r for r in master.load_parcel_master(spark.createDataFrame(rows, schema)).collect()}
    assert out["QV1"].promised_delivery_at.day == 3 and out["QV1"].merchant_name == "Shop "
    assert out["QV1"].service_level == "Express" and "QV2" in out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 5), st.sampled_from(["x", "y"])), min_size=1, max_size=12))
def test_merge_is_idempotent_and_order_free(spark, batch):
    target = spark.createDataFrame([("a", 0, "old"), ("z", 0, "keep")], "k string, o long, v string")
    b = spark.createDataFrame(batch, "k string, o long, v string")
    once = merge_upsert(target, b, ["k"], ["o", "v"])
    twice = merge_upsert(once, b, ["k"], ["o", "v"])
    reordered = merge_upsert(target, spark.createDataFrame(list(reversed(batch)), "k string, o long, v string"), ["k"], ["o", "v"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in reordered.collect())
    assert ("z", 0, "keep") in rows and len({r[0] for r in rows}) == len(rows)


def test_seed_csv_reads_with_declared_types(spark, sf_small):
    import tempfile

    from scantrail.sources.tables import read_seed_csv, read_source

    steps = read_source(spark, sf_small, "step_vocabulary")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/step_vocabulary.csv"
    steps.toPandas().to_csv(path, index=False)
    seed = read_seed_csv(spark, path)
    assert dict(seed.dtypes)["is_terminal"] == "boolean" and dict(seed.dtypes)["step_sequence"] == "int"
    assert sorted(tuple(r) for r in seed.collect()) == sorted(tuple(r) for r in steps.collect())


def test_columns_that_follow_from_others_are_not_shuffled(spark):
    rows = spark.range(3).withColumn("day", F.lit("a"))
    laid = layout(rows, ["day"], None, complete=lambda df: df.withColumn("digest", F.md5(F.col("id").cast("string"))))
    plan = laid._jdf.queryExecution().optimizedPlan().toString()
    assert "digest" in plan[: plan.index("RebalancePartitions")]
    assert "digest" not in plan[plan.index("RebalancePartitions") :]


def test_columns_that_follow_from_others_are_not_sorted(spark):
    rows = spark.range(3).withColumn("day", F.col("id") % 2)
    laid = layout(rows, ["day"], None, complete=lambda df: df.withColumn("digest", F.md5(F.col("id").cast("string"))))
    plan = laid._jdf.queryExecution().optimizedPlan().toString()
    assert "digest" in plan[: plan.index("Sort")] and "digest" not in plan[plan.index("Sort") :]


def test_stored_tables_are_compressed_with_zstd(spark):
    store = TableStore(spark, warehouse_root(spark))
    store.write("t", spark.range(3))
    assert all(".zstd." in name for name in store.read("t").inputFiles())


def test_latest_scans_shuffle_only_repeated_events(spark):
    """The same rows as of the raw scan operator, whose plan groups every scan."""
    rows = feed(
        spark,
        {"feed_offset": 1, "event_id": "a"},
        {"feed_offset": 3, "event_id": "a", "epc_list": ["urn:epc:id:gsin:QVOTHER"]},
        {"feed_offset": 2, "event_id": "b"},
        {"feed_offset": 4, "event_id": None},
    )
    found = ingest.latest_scans(new_store(spark), rows)
    assert sorted(found.collect()) == sorted(contract.raw_scans(contract.classify_feed(rows)).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("LeftAnti")]
