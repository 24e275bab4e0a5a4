"""An archive of raw rows that outlive their retention, and rebuilds from it.

Expiring landing days are merged by key into ``archive/<raw table>`` and dropped from
the raw table only after that, so a crash in between leaves rows in both places and
none lost. Archiving them again changes nothing. A rebuild takes each key once: from
raw where it is still there, else from the archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import governance
from scantrail.plans import ingest
from scantrail.plans.model import Model
from scantrail.plans.store import TableStore

#: Key of each raw table, and the columns that order copies of one key.
RAW_KEYS = {
    ingest.RAW_SCANS: ("event_id", ingest.SCAN_ORDER),
    ingest.RAW_QUARANTINE: ("quarantine_key", ingest.QUARANTINE_ORDER),
    ingest.RAW_PARCELS: ("parcel_id", ("landed_at", "promised_delivery_at", "merchant_id")),
    ingest.RAW_LOCATIONS: ("gln", ("landed_at", "name")),
}


def archive_expiring(store: TableStore, as_of: dt.date | dt.datetime, retention_days: int) -> None:
    """Move raw rows that landed more than ``retention_days`` before ``as_of`` to the archive."""
    cutoff = governance.retention_cutoff(as_of, retention_days)
    for name, (key, order) in RAW_KEYS.items():
        raw = store.read(name, merge_schema=True)
        days = governance.expired_partitions(raw, cutoff)
        if days:
            expiring = raw.where(F.col(ingest.LANDED_DATE) < F.lit(cutoff))
            ingest.merge_into(store, f"archive/{name}", expiring, [key], list(order))
            store.clear_partitions(name, ingest.LANDED_DATE, days)


def raw_and_archived(store: TableStore, name: str) -> DataFrame:
    """All rows of a raw table, those in the archive included; ``archived`` tells them apart."""
    raw = store.read(name, merge_schema=True).withColumn("archived", F.lit(False))
    if not store.exists(f"archive/{name}"):
        return raw
    key = RAW_KEYS[name][0]
    gone = store.read(f"archive/{name}", merge_schema=True).join(raw.select(key), key, "left_anti")
    return raw.unionByName(gone.withColumn("archived", F.lit(True)), allowMissingColumns=True)


def whole_model(store: TableStore, cfg: BuildConfig) -> Model:
    """A model of all history: its raw layer is raw and archive together."""
    return Model(
        store.spark,
        cfg,
        raw_scans=raw_and_archived(store, ingest.RAW_SCANS),
        quarantine=raw_and_archived(store, ingest.RAW_QUARANTINE),
        raw_parcels=raw_and_archived(store, ingest.RAW_PARCELS),
        raw_locations=raw_and_archived(store, ingest.RAW_LOCATIONS),
        steps=store.read(ingest.REF_STEPS),
    )


def archived_scans_by_day(store: TableStore) -> DataFrame:
    """Scans of each event day in the stored fact, and how many have their raw row in the archive."""
    origin = raw_and_archived(store, ingest.RAW_SCANS).select("event_id", "archived")
    return (
        store.read("fct_parcel_scan")
        .join(origin, "event_id")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("scans"), F.count_if("archived").alias("archived_scans"))
    )
