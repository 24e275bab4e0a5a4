"""Replaying quarantined records (made up for the tests) after a correction."""

from __future__ import annotations

import datetime as dt

from scantrail.config import BuildConfig
from scantrail.plans import ingest
from scantrail.plans.replay import record_time_from_landing, replay_quarantine
from scantrail.plans.store import CursorStore, TableStore, warehouse_root
from tests.test_contract import feed

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def test_a_second_replay_loads_nothing(spark):
    store = TableStore(spark, warehouse_root(spark))
    rows = feed(
        spark,
        {"feed_offset": 1, "event_id": "fixed", "record_time": None, "extra_json": '{"a.b": 1}'},
        {"feed_offset": 2, "event_id": "garbled", "record_time": "yesterday"},
        {"feed_offset": 3, "event_id": "still bad", "record_time": None, "biz_step": None},
        {"feed_offset": 4, "event_id": None},
        {"feed_offset": 5, "event_id": "resent", "record_time": None},
        {"feed_offset": 6, "event_id": "resent"},
    )
    ingest.ingest_scan_load(store, rows, BuildConfig())
    cursor, quarantined = CursorStore(store).latest(), store.read(ingest.RAW_QUARANTINE).count()
    out = {r.quarantine_key: (r.violation, r.new_violation, r.outcome) for r in replay_quarantine(store, record_time_from_landing, AT).collect()}
    assert out["fixed"] == out["garbled"] == ("missing_record_time", None, "loaded")
    assert out["still bad"] == ("missing_record_time", "missing_biz_step", "rejected")
    assert out["resent"] == ("missing_record_time", None, "superseded")
    assert len(out) == 5 and sorted(o[2] for o in out.values()).count("rejected") == 2
    raw = {r.event_id: r for r in store.read(ingest.RAW_SCANS).collect()}
    assert set(raw) == {"fixed", "garbled", "resent"}
    assert raw["fixed"].landed_date == AT.date() and raw["fixed"].record_time == dt.datetime(2026, 6, 1, 9)
    assert raw["fixed"].extras["a.b"] == "1"
    again = {r.outcome for r in replay_quarantine(store, record_time_from_landing, AT + dt.timedelta(days=1)).collect()}
    assert again == {"rejected", "superseded"}
    assert {r.event_id: r for r in store.read(ingest.RAW_SCANS).collect()} == raw
    assert CursorStore(store).latest() == cursor and store.read(ingest.RAW_QUARANTINE).count() == quarantined
