"""One ingestion load: landed feed -> raw scan and quarantine tables.

Steps, in order:

1. read the stored cursor and select feed rows after it (pushed-down filter);
2. flatten, parse and classify every row once, persisted because it feeds
   both outputs;
3. merge the valid copies into the raw scan table by ``event_id`` and the
   rejected ones into the quarantine table by ``quarantine_key``, rewriting
   only the landing-day partitions that gain or lose a row;
4. append the new cursor, the highest offset read, only after both tables
   have committed. A failure before step 4 leaves the cursor where it was,
   and the keyed merges make the retried load converge.

Payload keys that the contract does not name are kept in the ``extras`` map of
each row, whatever they are called and however many there are; ``operators.evolve``
turns them into typed columns on reading.

Every stored row carries the load id that wrote it and a deterministic row
id. A rerun on an unchanged feed reads nothing new and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.dedup import latest_of_repeats, latest_per_key, repeated_keys
from scantrail.functions.parsing import utc_date
from scantrail.operators import contract, erasure, master
from scantrail.operators.flatten import UNMAPPED_SOURCES, extras_column, extras_kinds_column
from scantrail.plans.concurrent import run_all
from scantrail.plans.store import CursorStore, TableStore
from scantrail.sources.cursor import feed_after_cursor

RAW_SCANS = "raw_scan_events"
RAW_QUARANTINE = "raw_scan_events_quarantine"
RAW_PARCELS = "raw_parcels"
RAW_LOCATIONS = "raw_locations"
REF_STEPS = "ref_biz_step"
RAW_TABLES = (RAW_SCANS, RAW_QUARANTINE, RAW_PARCELS, RAW_LOCATIONS)

#: Hashes of the tracking numbers that were erased and must not be loaded again.
ERASED = "_erased_parcels"

LANDED_DATE = "landed_date"
SCAN_ORDER = contract.SCAN_ORDER
QUARANTINE_ORDER = ("feed_offset", "landed_at", "payload")


#: Up to this many keys are sent to every executor to find their rows; with more, rows are shuffled.
BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class LoadResult:
    load_id: int
    since_offset: int
    next_offset: int
    rows_read: int
    scans_added: int = 0
    quarantined_added: int = 0


def _row_id(load_id: int, *key_cols: str) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(load_id)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]))


def scan_row(load_id: int) -> Callable[[DataFrame], DataFrame]:
    """Completes valid scans to rows of the raw table: unmapped keys, load and row id.

    All of it follows from the row itself and is far larger than what it follows
    from, so it is added last, once rows no longer move between tasks.
    """
    return lambda scans: scans.select(
        *contract.RAW_SCAN_COLUMNS,
        extras_column().alias("extras"),
        extras_kinds_column().alias("extras_kinds"),
        F.lit(load_id).cast("long").alias("load_id"),
        _row_id(load_id, "event_id").alias("row_id"),
        LANDED_DATE,
    )


def classified_records(feed: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record judged, with what its raw or quarantine row is made from."""
    judged = contract.classify_feed(feed, with_payload=with_payload, keep=UNMAPPED_SOURCES)
    return judged.drop("event_time", "record_time")


def latest_copies(store: TableStore, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One winner per key. ``rows`` are read more than once, so derive them from a
    stored or persisted frame."""
    repeated = store.stage(repeated_keys(rows, keys))
    if repeated.count() > BROADCAST_KEYS:
        return latest_per_key(rows, keys, order_by)
    return latest_of_repeats(rows, keys, order_by, repeated)


def latest_scans(store: TableStore, feed: DataFrame) -> DataFrame:
    """The rows of ``contract.raw_scans``, of which only those are shuffled whose event
    the feed holds more than once."""
    valid = contract.valid_scans(contract.classify_feed(feed))
    return latest_copies(store, valid, ["event_id"], list(SCAN_ORDER))


def merge_into(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    partition_col: str = LANDED_DATE,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    single: bool = False,
) -> int:
    """Upsert ``batch`` into a stored table partitioned by landing day.

    The batch is reduced to one winner per key and staged. Only partitions
    that receive a winner or hold a row it replaces are rewritten; a replaced
    row's old partition is rewritten without it. Returns how many keys are new.
    Erased parcels stay out. ``complete`` adds the columns that follow from others of the
    row. A ``single`` batch has one row per key already.
    """
    where = erasure.PERSONAL.get(name)
    if where and store.exists(ERASED):
        batch = erasure.without_erased(complete(batch) if complete else batch, where, store.read(ERASED))
        complete = None
    latest = batch if single else latest_copies(store, batch, keys, order_by)
    if not store.exists(name):
        # First load: the winners are the table.
        store.write(name, latest, partition_by=[partition_col], complete=complete)
        return store.read(name).count()
    winners = store.stage(latest)
    if winners.isEmpty():
        return 0
    target = store.read(name, merge_schema=True)
    batch_keys = winners.select(*keys)
    replaced = store.stage(target.select(*keys, partition_col).join(batch_keys, list(keys), "left_semi"))
    changes = replaced.select(partition_col, F.lit(-1).alias("added")).union(
        winners.select(partition_col, F.lit(1).alias("added"))
    )
    touched = {day: added for day, added in changes.groupBy(partition_col).agg(F.sum("added")).collect()}
    days = sorted(touched)
    stored = target.filter(F.col(partition_col).isin(*days))
    rows = {day: n for day, n in stored.groupBy(partition_col).count().collect()}
    gone = replaced.select(*keys)
    if replaced.count() <= BROADCAST_KEYS // 4:
        gone = F.broadcast(gone)
    added = complete(winners) if complete else winners
    content = stored.join(gone, list(keys), "left_anti").unionByName(added, allowMissingColumns=True)
    filled = [day for day in days if rows.get(day, 0) + touched[day] > 0]
    store.replace_partitions(name, content, partition_col, days, filled=filled)
    return sum(touched.values())


def ingest_scan_load(store: TableStore, feed: DataFrame, cfg: BuildConfig) -> LoadResult:
    """Run one load of the scan feed into the raw scan and quarantine tables."""
    cursor = CursorStore(store)
    last_load, since = cursor.latest()
    load_id = last_load + 1

    read = feed_after_cursor(feed, since)
    classified = classified_records(read).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = classified.agg(F.count(F.lit(1)).alias("n"), F.max("feed_offset").alias("mx")).first()
        rows_read = int(stats.n)
        next_offset = int(stats.mx) if stats.mx is not None and stats.mx > since else since

        valid = contract.valid_scans(classified, extra_cols=UNMAPPED_SOURCES).withColumn(LANDED_DATE, utc_date("landed_at"))

        rejected = contract.quarantine_candidates(classified).withColumns(
            {
                "load_id": F.lit(load_id).cast("long"),
                "row_id": _row_id(load_id, "quarantine_key"),
                LANDED_DATE: utc_date("landed_at"),
            }
        )
        if store.exists(RAW_QUARANTINE):
            # A record without an offset is read by every load; store it once.
            stored_keys = store.read(RAW_QUARANTINE).select("quarantine_key")
            positioned = rejected.filter(F.col("feed_offset").isNotNull())
            unpositioned = rejected.filter(F.col("feed_offset").isNull()).join(stored_keys, "quarantine_key", "left_anti")
            rejected = positioned.unionByName(unpositioned)
        # The two tables are independent: merge them at the same time.
        added = run_all(
            {
                RAW_SCANS: lambda: merge_into(
                    store, RAW_SCANS, valid, ["event_id"], list(SCAN_ORDER), complete=scan_row(load_id)
                ),
                RAW_QUARANTINE: lambda: merge_into(
                    store, RAW_QUARANTINE, rejected, ["quarantine_key"], list(QUARANTINE_ORDER)
                ),
            }
        )
    finally:
        classified.unpersist()

    if next_offset != since:
        cursor.commit(load_id, next_offset, rows_read)
    return LoadResult(load_id, since, next_offset, rows_read, added[RAW_SCANS], added[RAW_QUARANTINE])


def load_master_tables(store: TableStore, parcel_feed: DataFrame, location_feed: DataFrame, steps: DataFrame) -> None:
    """Upsert parcel and location snapshots and load the step vocabulary.

    Snapshots are re-read whole; keys absent from a later snapshot stay. A
    null required column fails the load before anything is written.
    """
    parcels = master.parse_parcel_snapshots(parcel_feed).withColumn(LANDED_DATE, utc_date("landed_at"))
    locations = master.parse_location_snapshots(location_feed).withColumn(LANDED_DATE, utc_date("landed_at"))
    run_all(
        {
            RAW_PARCELS: lambda: merge_into(
                store, RAW_PARCELS, parcels, ["parcel_id"], ["landed_at", "promised_delivery_at", "merchant_id"]
            ),
            RAW_LOCATIONS: lambda: merge_into(store, RAW_LOCATIONS, locations, ["gln"], ["landed_at", "name"]),
            REF_STEPS: lambda: store.write(REF_STEPS, master.load_step_vocabulary(steps).coalesce(1)),
        }
    )


def merge_valid_batch(store: TableStore, feed_rows: DataFrame, load_id: int) -> None:
    """Upsert the valid records of ``feed_rows`` into the stored raw scans.

    Within the batch the copy with the highest offset wins per event id; it
    then replaces the stored row whatever the stored row's offset.
    """
    classified = classified_records(feed_rows, with_payload=False).persist(StorageLevel.MEMORY_AND_DISK)
    valid = contract.valid_scans(classified, extra_cols=UNMAPPED_SOURCES).withColumn(LANDED_DATE, utc_date("landed_at"))
    try:
        merge_into(store, RAW_SCANS, valid, ["event_id"], list(SCAN_ORDER), complete=scan_row(load_id))
    finally:
        classified.unpersist()
