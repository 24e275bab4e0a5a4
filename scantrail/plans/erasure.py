"""Erase parcels from every stored table, and keep them out of later loads.

The list of erased numbers is written first, so a run that crashes can be repeated: it
finds what is left. Loads look each batch up in this list (``plans.ingest.merge_into``).
Only partitions that hold such rows are rewritten. Scorecards hold no tracking numbers
and stay as published; a later build counts only the parcels that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.functions.dedup import key_hash, split_by_key
from scantrail.operators import erasure
from scantrail.plans import ingest
from scantrail.plans.publish import BUILDS, BUILDS_SCHEMA
from scantrail.plans.store import TableStore
from scantrail.plans.warehouse import FACT_CLUSTER, FACT_PARTITION

SUMMARY = "table_name string, rows_before bigint, rows_deleted bigint, values_cleared bigint"
PARTITIONS = {
    ingest.RAW_SCANS: ingest.LANDED_DATE,
    ingest.RAW_QUARANTINE: ingest.LANDED_DATE,
    ingest.RAW_PARCELS: ingest.LANDED_DATE,
    "stg_scan_events": FACT_PARTITION,
    "fct_parcel_scan": FACT_PARTITION,
}


def remember_erased(store: TableStore, parcels: DataFrame) -> None:
    """Add ``parcel_id`` to the warehouse's list of erased numbers."""
    odd = parcels.where(~F.col("parcel_id").rlike("^[A-Za-z0-9]+$"))
    if not odd.isEmpty():
        raise ValueError("tracking numbers are letters and digits; mentions of others can't be told from other text")
    known = store.read_or_empty(ingest.ERASED, erasure.NUMBERS_SCHEMA)
    fresh = erasure.erased_numbers(parcels).join(known, ["length", "number_hash"], "left_anti")
    store.append(ingest.ERASED, store.stage(fresh))


def erase_from(store: TableStore, path: str, table: str) -> tuple[int, int, int]:
    """Erase what the table at ``path`` holds of the erased parcels; ``table`` tells its
    kind. Returns its rows before, the rows deleted and the values cleared."""
    where, partition = erasure.PERSONAL[table], PARTITIONS.get(table)
    rows = store.read(path, merge_schema=True)
    before = rows.count()
    found = store.stage(erasure.found_numbers(rows, where, store.read(ingest.ERASED)))
    if found.isEmpty():
        return before, 0, 0
    # Rows that mention none of the numbers needn't be shuffled to be joined with them.
    hashes = store.stage(found.select(key_hash([where.key])).distinct())
    if hashes.count() <= ingest.BROADCAST_KEYS:
        naming, others = split_by_key(rows, [where.key], hashes)
    else:
        naming, others = rows, rows.limit(0)
    marked = erasure.marked(naming, where, found)
    changed = marked.where("erase or cleared > 0")
    counts = [F.count_if("erase").alias("deleted"), F.sum("cleared").alias("cleared")]
    if partition is None:
        total = changed.agg(*counts).first()
        if total.deleted:
            store.write(path, store.stage(marked.where("not erase").select(*rows.columns).unionByName(others)))
        return before, total.deleted, total.cleared or 0
    touched = changed.groupBy(partition).agg(*counts).collect()
    days = sorted(r[partition] for r in touched)
    if days:
        left = marked.where(~F.col("erase")).select(*rows.columns).unionByName(others).where(F.col(partition).isin(*days))
        cluster = FACT_CLUSTER if table == "fct_parcel_scan" else None
        rows_of = {r[0]: r[1] for r in rows.where(F.col(partition).isin(*days)).groupBy(partition).count().collect()}
        filled = [r[partition] for r in touched if rows_of[r[partition]] > r.deleted]
        store.replace_partitions(path, left, partition, days, sort_within=cluster, filled=filled, rearrange=False)
    return before, sum(r.deleted for r in touched), sum(r.cleared for r in touched)


def erase_parcels(store: TableStore, parcels: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Erase ``parcel_id`` from the raw, modelled, archived and published tables.

    Returns rows before, rows deleted and values cleared of each raw and modelled table.
    A second run deletes and clears nothing.
    """
    remember_erased(store, parcels)
    builds = [r.build for r in store.read_or_empty(BUILDS, BUILDS_SCHEMA).select("build").collect()]
    done = {}
    for table in erasure.PERSONAL:
        copies = [f"archive/{table}", *(f"versions/{table}/build={build}" for build in builds)]
        for path in (table, *copies):
            if store.exists(path):
                counts = erase_from(store, path, table)
                if path == table:
                    done[table] = counts
    return done
