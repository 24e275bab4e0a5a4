"""Contract classification, flattening, extras and quarantine keys on
hand-built feed rows (identifiers, times and payloads are made up for the
tests)."""

from __future__ import annotations

import json

from scantrail.operators import contract, flatten
from scantrail.sources.tables import SCAN_FEED_SCHEMA

GOOD = dict(
    feed_offset=10,
    event_id="e-1",
    epc_list=["urn:epc:id:gsin:QV0000000001XZ"],
    event_time="2026-06-01T10:00:00+02:00",
    record_time="2026-06-01T08:05:00.123456+00:00",
    biz_step="urn:epcglobal:cbv:bizstep:receiving",
    disposition="urn:epcglobal:cbv:disp:in_progress",
    biz_location={"id": "urn:epc:id:sgln:1234567890123"},
    read_point={"id": "urn:epc:id:sgln:1234567890123.D1"},
    event_type="ObjectEvent",
    action="OBSERVE",
    event_time_zone_offset="+02:00",
    extra_json=None,
    fetched_at=None,
)


def feed(spark, *rows):
    import datetime as dt

    data = []
    for r in rows:
        d = {**GOOD, **r}
        d["fetched_at"] = d["fetched_at"] or dt.datetime(2026, 6, 1, 9, 0)
        data.append(tuple(d[f.name] for f in SCAN_FEED_SCHEMA.fields))
    return spark.createDataFrame(data, SCAN_FEED_SCHEMA)


def violations(spark, *rows):
    return [r.violation for r in contract.classify_contract_violations(feed(spark, *rows)).collect()]


def test_valid_record_has_no_violation(spark):
    assert violations(spark, {}) == [None]


def test_first_missing_field_is_named(spark):
    got = violations(
        spark,
        {"feed_offset": 0},
        {"feed_offset": None},
        {"event_id": "", "biz_step": None},
        {"epc_list": []},
        {"epc_list": ["urn:epc:id:gsin:"]},
        {"event_time": "not-a-time"},
        {"event_time": ""},
        {"record_time": None},
        {"biz_step": "urn:epcglobal:cbv:bizstep:"},
        {"disposition": None},
        {"biz_location": None},
    )
    assert got == [
        "missing_feed_offset",
        "missing_feed_offset",
        "missing_event_id",
        "missing_parcel_id",
        "missing_parcel_id",
        "missing_event_time",
        "missing_event_time",
        "missing_record_time",
        "missing_biz_step",
        "missing_disposition",
        "missing_location_gln",
    ]


def test_flatten_takes_first_epc_and_urn_tails(spark):
    row = flatten.flatten_scan_records(
        feed(spark, {"epc_list": ["urn:epc:id:gsin:QVA", "urn:epc:id:gsin:QVB"]}, {"epc_list": ["QVPLAIN"]})
    ).collect()
    assert [r.parcel_id for r in row] == ["QVA", "QVPLAIN"]
    assert row[0].location_gln == "1234567890123" and row[0].read_point == "1234567890123.D1"
    assert row[0].biz_step == "receiving" and row[0].event_time == "2026-06-01T10:00:00+02:00"


def test_extras_rename_owned_keys_and_keep_json_text(spark):
    extra = json.dumps({"parcelID": "QV9", "landed_at": "2020-01-01", "Event_ID": "x", "sensorTempC": 8.5,
                        "sensorFlags": ["tilt", "drop"], "handlerBadge": {"shift": "B", "lane": 2}, "note": None})
    m = flatten.passthrough_unknown_fields(feed(spark, {"extra_json": extra, "action": None})).first().extras
    assert m["source_parcelID"] == "QV9"
    assert m["source_landed_at"] == "2020-01-01"
    assert m["source_Event_ID"] == "x"
    assert m["sensorTempC"] == "8.5"
    assert m["sensorFlags"] == '["tilt","drop"]'
    assert m["handlerBadge"] == '{"shift":"B","lane":2}'
    assert m["note"] is None
    assert m["eventType"] == "ObjectEvent" and "action" not in m
    assert "parcelID" not in m and "landed_at" not in m


def test_quarantine_key_falls_back_to_payload_hash(spark):
    df = feed(spark, {"event_id": None, "feed_offset": 5}, {"event_id": None, "feed_offset": 5}, {"event_id": "", "feed_offset": 6, "biz_step": None})
    q = contract.build_quarantine_rows(contract.classify_feed(df, with_payload=True)).collect()
    assert len(q) == 2
    for r in q:
        assert len(r.quarantine_key) == 40 and r.violation == "missing_event_id"
        payload = json.loads(r.payload)
        assert list(payload) == sorted(payload) and "fetched_at" not in payload and "extra_json" not in payload


def test_quarantine_keeps_highest_offset_copy(spark):
    df = feed(spark, {"event_id": "e-9", "feed_offset": 5, "biz_step": None}, {"event_id": "e-9", "feed_offset": 7, "disposition": None})
    q = contract.build_quarantine_rows(contract.classify_feed(df, with_payload=True)).collect()
    assert [(r.quarantine_key, r.feed_offset, r.violation) for r in q] == [("e-9", 7, "missing_disposition")]


def test_raw_scans_keep_highest_offset_and_parse_times(spark):
    df = feed(spark, {"feed_offset": 3}, {"feed_offset": 9, "event_time": "2026-06-01T09:00:00Z"}, {"feed_offset": 9, "event_time": "2026-06-01T09:00:00Z"})
    raw = contract.raw_scans(contract.classify_feed(df)).collect()
    assert len(raw) == 1 and raw[0].feed_offset == 9
    assert raw[0].event_time.isoformat().startswith("2026-06-01T09:00:00")
    assert raw[0].landed_at is not None


def test_extras_of_odd_payloads(spark):
    """Made-up payloads: repeated and colliding keys, numbers as written, text that is no object."""
    cases = {
        '{"a":1,"a":2}': {"a": "2"},
        '{"landed_at":"x","source_landed_at":"y"}': {"source_landed_at": "y"},
        '{"n": 1.10, "e": 1e3, "big": 12345678901234567890.50, "t": true, "s": "1.10, \\"2\\": 3"}': {
            "n": "1.10", "e": "1e3", "big": "12345678901234567890.50", "t": "true", "s": '1.10, "2": 3',
        },
        '{"o": {"x": [1.0, "2.0", false, null]}, "z": null}': {"o": '{"x":[1.0,"2.0",false,null]}', "z": None},
        '{"cut": 1': {"extra_json": '{"cut": 1'},
        "[1, 2]": {"extra_json": "[1, 2]"},
        "": {},
    }
    rows = [{"feed_offset": i, "extra_json": text, "action": None} for i, text in enumerate(cases)]
    found = flatten.passthrough_unknown_fields(feed(spark, *rows)).orderBy("feed_offset").collect()
    fixed = {"eventType", "eventTimeZoneOffset"}
    assert [{k: v for k, v in r.extras.items() if k not in fixed} for r in found] == list(cases.values())
