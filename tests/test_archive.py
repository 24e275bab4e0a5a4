"""Raw rows move to the archive when they expire, and rebuilds still cover all history."""

from __future__ import annotations

import datetime as dt

from scantrail.config import BuildConfig
from scantrail.plans import archive, ingest, warehouse
from scantrail.plans.model import Sources
from scantrail.plans.store import CursorStore, TableStore, warehouse_root

CFG = BuildConfig()
AS_OF = dt.date(2026, 9, 30)


def test_rebuild_after_expiry_equals_the_build_before(spark, sf_small):
    store = TableStore(spark, warehouse_root(spark))
    src = Sources(spark, sf_small)
    ingest.ingest_scan_load(store, src.scan_feed, CFG)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    cursor = CursorStore(store).latest()

    def modelled():
        return {n: sorted(map(repr, store.read(n).select(*columns).collect())) for n, columns in compared.items()}

    model = warehouse.stored_model(store, CFG)
    compared = {n: df.columns for n, df in model.tables().items() if n in warehouse.MODELS}
    warehouse.build_models(store, CFG)
    before = modelled()
    raw_before = {n: store.read(n).count() for n in ingest.RAW_TABLES}

    archive.archive_expiring(store, AS_OF, CFG.raw_retention_days)
    assert store.read(ingest.RAW_SCANS).count() < raw_before[ingest.RAW_SCANS]
    # What was archived lands in raw once more and expires again: nothing is added.
    scans = f"archive/{ingest.RAW_SCANS}"
    again = store.stage(store.read(scans, merge_schema=True))
    archived = again.count()
    ingest.merge_into(store, ingest.RAW_SCANS, again, ["event_id"], list(ingest.SCAN_ORDER))
    whole = archive.raw_and_archived(store, ingest.RAW_SCANS)
    assert whole.count() == raw_before[ingest.RAW_SCANS] and whole.where("archived").isEmpty()
    archive.archive_expiring(store, AS_OF, CFG.raw_retention_days)
    assert store.read(scans).count() == archived
    for name, n in raw_before.items():
        assert archive.raw_and_archived(store, name).count() == n

    warehouse.build_models(store, CFG, model=archive.whole_model(store, CFG))
    assert modelled() == before
    assert CursorStore(store).latest() == cursor
