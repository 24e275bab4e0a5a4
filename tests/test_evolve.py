"""Open schema: promoted payload keys, their snake_case names and types
(payloads are made up for the tests)."""

from __future__ import annotations

import json

from scantrail.config import BuildConfig
from scantrail.operators.evolve import evolved_raw_scans, snake_case
from scantrail.plans import ingest
from scantrail.plans.store import TableStore, warehouse_root
from tests.test_contract import feed


def test_snake_case_rule():
    assert snake_case("sensorTempC") == "sensor_temp_c"
    assert snake_case("source_parcelID") == "source_parcel_id"
    assert snake_case("source_Event_ID") == "source_event_id"
    assert snake_case("eventTimeZoneOffset") == "event_time_zone_offset"
    assert snake_case("a__b") == "a_b"


def test_keys_are_typed_over_every_load(spark):
    store = TableStore(spark, warehouse_root(spark))
    cfg = BuildConfig()
    first = [
        {"feed_offset": 1, "event_id": "a", "extra_json": json.dumps({"sensorTempC": 8.5, "isFragile": True, "mixed": 1})},
        {"feed_offset": 2, "event_id": "b", "extra_json": json.dumps({"sensorTempC": 9, "isFragile": False, "flags": ["x"]})},
    ]
    second = [
        {"feed_offset": 3, "event_id": "c", "extra_json": json.dumps({"sensor_temp_c": 7.25, "mixed": "text", "badge": {"shift": "A"}})},
        {"feed_offset": 4, "event_id": "d", "extra_json": None, "action": None},
    ]
    ingest.ingest_scan_load(store, feed(spark, *first), cfg)
    ingest.ingest_scan_load(store, feed(spark, *second), cfg)
    out = evolved_raw_scans(store.read(ingest.RAW_SCANS, merge_schema=True))
    types = dict(out.dtypes)
    assert types["sensor_temp_c"] == "double" and types["is_fragile"] == "boolean"
    assert types["mixed"] == "string" and types["flags"] == "string" and types["badge"] == "string"
    assert types["event_type"] == "string" and types["action"] == "string"
    rows = {r.event_id: r for r in out.collect()}
    assert [rows[k].sensor_temp_c for k in "abcd"] == [8.5, 9.0, 7.25, None]
    assert rows["a"].is_fragile is True and rows["b"].is_fragile is False and rows["c"].is_fragile is None
    assert rows["a"].mixed == "1" and rows["c"].mixed == "text"
    assert rows["b"].flags == '["x"]' and json.loads(rows["c"].badge) == {"shift": "A"}
    assert rows["d"].action is None and rows["d"].event_type == "ObjectEvent"
