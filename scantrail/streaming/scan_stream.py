"""The scan feed as a restartable stream.

The landed feed folder is read with the file source in landing order: one landed
file per micro-batch, or, to catch up with a backlog, all files that are there in
one. Each batch rewrites the stored days that it touches, so a backlog taken file by
file would write the tables once per file. The stream's checkpoint records which files
were processed, so a stopped query resumes where it left off. There is deliberately no event-time watermark: a scan
that arrives 40 days after it happened still lands and still moves its
parcel's milestones and its delivery day's scorecard row.

Each micro-batch is applied with ``foreachBatch``:

1. classify the batch once (persisted: it feeds both outputs);
2. upsert valid scans into the raw table by ``event_id`` and rejected ones
   into quarantine by ``quarantine_key``. The latest landing hour wins, then
   the highest feed offset, within a batch and against the stored row, so
   files of one hour may arrive in any order;
3. optionally recompute the milestones (and journeys) of the parcels the
   batch touched and merge them by ``parcel_id``, then rebuild the
   scorecard rows of the delivery days those journeys moved in or out of.

State lives in the stored tables, not in a state store, so the stream and a
batch rebuild read and write the same tables. The parcels that a batch touches
and the delivery days they had before are stored before its first write. A
batch that is replayed after a crash takes them from there, since the tables
may already have changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.parsing import utc_date, utc_hour
from scantrail.functions.dedup import latest_per_key
from scantrail.operators import contract, facts
from scantrail.operators.flatten import UNMAPPED_SOURCES
from scantrail.plans import ingest
from scantrail.plans.concurrent import run_all
from scantrail.plans.model import Model
from scantrail.plans.store import TableStore
from scantrail.sources.tables import SCAN_FEED_SCHEMA, source_path

MILESTONES = "parcel_milestones"
JOURNEY = "fct_parcel_journey"
MART = "service_performance_daily"
PARCEL_BUCKET = "parcel_bucket"
BUCKETS = 64
# The latest landing hour wins, then the highest offset.
STREAM_SCAN_ORDER = ("landing_hour", *contract.SCAN_ORDER)
DELIVERY_DAYS = "parcel_id string, delivered_date date"
STREAM_QUARANTINE_ORDER = ("landing_hour", "feed_offset", "landed_at", "payload")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any file system that Spark reads is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def scan_feed_stream(
    spark: SparkSession, base_dir: str, name: str = "scan_feed", files_per_batch: int | None = 1
) -> DataFrame:
    """Streaming read of a landed feed: the folder ``<base>/<name>/`` or
    ``<base>/<name>.parquet/`` (one file per landing), or a single file of the
    latter name. Without ``files_per_batch``, a batch takes every new file."""
    path = source_path(base_dir, name)
    reader = spark.readStream.schema(SCAN_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _bucket(col: str = "parcel_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


@dataclass
class ScanStream:
    """Applies micro-batches of the scan feed to a warehouse.

    ``maintain``: '' (raw and quarantine only), 'milestones', or 'mart'
    (milestones, journeys and the daily scorecard). ``parcels``,
    ``locations`` and ``steps`` are the current raw master data. ``changes``
    is the store's folder for what each batch touches; each stream checkpoint
    has its own.
    """

    store: TableStore
    cfg: BuildConfig
    maintain: str = ""
    parcels: DataFrame | None = None
    locations: DataFrame | None = None
    steps: DataFrame | None = None
    changes: str = "_changes"
    batches: list[int] = field(default_factory=list)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_id = int(batch_id) + 1
        classified = ingest.classified_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        landing = {ingest.LANDED_DATE: utc_date("landed_at"), "landing_hour": utc_hour("landed_at")}
        try:
            valid = contract.valid_scans(classified, extra_cols=UNMAPPED_SOURCES).withColumns(landing)
            winners = self._newer_than_stored(ingest.latest_copies(self.store, valid, ["event_id"], STREAM_SCAN_ORDER))
            if self.store.exists(ingest.RAW_SCANS):
                winners = self.store.stage(winners)
            touched = self._touched(winners, int(batch_id)) if self.maintain else None

            rejected = contract.quarantine_candidates(classified).withColumns(
                {
                    "load_id": F.lit(load_id).cast("long"),
                    "row_id": ingest._row_id(load_id, "quarantine_key"),
                    **landing,
                }
            )
            q_winners = latest_per_key(rejected, ["quarantine_key"], STREAM_QUARANTINE_ORDER).drop("landing_hour")
            # The two tables are independent: merge them at the same time.
            run_all(
                {
                    ingest.RAW_SCANS: lambda: ingest.merge_into(
                        self.store, ingest.RAW_SCANS, winners, ["event_id"], list(ingest.SCAN_ORDER),
                        complete=ingest.scan_row(load_id), single=True,
                    ),
                    ingest.RAW_QUARANTINE: lambda: ingest.merge_into(
                        self.store, ingest.RAW_QUARANTINE, q_winners, ["quarantine_key"], list(ingest.QUARANTINE_ORDER),
                        single=True,
                    ),
                }
            )
            if touched is not None:
                self._maintain(*touched)
        finally:
            classified.unpersist()
        self.batches.append(int(batch_id))

    def _newer_than_stored(self, scans: DataFrame) -> DataFrame:
        """Scans whose stored version, if any, is not of a later landing hour or
        a higher offset of the same hour."""
        if self.store.exists(ingest.RAW_SCANS):
            place = F.struct(utc_hour("landed_at").alias("hour"), "feed_offset")
            stored = self.store.read(ingest.RAW_SCANS).select("event_id", place.alias("stored_place"))
            stored = stored.join(scans.select("event_id"), "event_id", "left_semi")
            scans = scans.join(stored, "event_id", "left").filter(
                F.col("stored_place").isNull() | (place >= F.col("stored_place"))
            )
        return scans.drop("landing_hour", "stored_place")

    def _touched(self, winners: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Parcels whose scan set changes, which are the batch's parcels and, for
        replaced scans, the parcel of the stored version; and the delivery days
        that these parcels have so far."""
        parcels, days = (f"{self.changes}/{batch_id}/{name}" for name in ("parcels", "days"))
        if not self.store.exists(days):
            ids = winners.select("parcel_id")
            if self.store.exists(ingest.RAW_SCANS):
                stored = self.store.read(ingest.RAW_SCANS).select("event_id", "parcel_id")
                old = stored.join(winners.select("event_id"), "event_id", "left_semi")
                ids = ids.unionByName(old.select("parcel_id"))
            self.store.write(parcels, ids.distinct())
            before = self.store.read_or_empty(JOURNEY, DELIVERY_DAYS).select("parcel_id", "delivered_date")
            touched = before.join(self.store.read(parcels), "parcel_id", "left_semi")
            self.store.write(days, touched.select("delivered_date").distinct())
        return self.store.read(parcels), self.store.read(days)

    def _maintain(self, touched: DataFrame, days_before: DataFrame) -> None:
        raw = self.store.read(ingest.RAW_SCANS, merge_schema=True)
        if self.store.exists(MILESTONES):
            raw = raw.join(touched, "parcel_id", "left_semi")
        m = Model(self.store.spark, self.cfg, raw_scans=raw, raw_parcels=self.parcels,
                  raw_locations=self.locations, steps=self.steps)
        fresh = _merge_buckets(self.store, MILESTONES, m.milestones, touched)
        if self.maintain != "mart":
            return
        old_days = {r[0] for r in days_before.collect()}
        journeys = facts.fct_parcel_journey(m.dim_parcel, fresh.drop(PARCEL_BUCKET), self.cfg.key_salt)
        journeys = _merge_buckets(self.store, JOURNEY, journeys, touched)
        new_days = {r[0] for r in journeys.select("delivered_date").distinct().collect()}
        days = sorted(d for d in old_days | new_days if d is not None)
        if not days:
            return
        affected = self.store.read(JOURNEY).drop(PARCEL_BUCKET).filter(F.col("delivered_date").isin(*days))
        mart = facts.service_performance_daily(affected, m.dim_location, self.cfg.key_salt)
        self.store.replace_partitions(MART, self.store.stage(mart), "delivered_date", days)


def _merge_buckets(store: TableStore, name: str, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the touched parcels' rows; only their hash buckets are rewritten. Returns the
    fresh rows as they were written."""
    fresh = fresh.withColumn(PARCEL_BUCKET, _bucket())
    if not store.exists(name):
        store.write(name, fresh, partition_by=[PARCEL_BUCKET])
        return store.read(name)
    fresh = store.stage(fresh)
    buckets = sorted(r[0] for r in touched.select(_bucket().alias("b")).distinct().collect())
    kept = store.read(name).filter(F.col(PARCEL_BUCKET).isin(*buckets)).join(touched, "parcel_id", "left_anti")
    content = store.stage(kept.unionByName(fresh))
    store.replace_partitions(name, content, PARCEL_BUCKET, buckets)
    return fresh


def follow_feed(
    spark: SparkSession,
    base_dir: str,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> None:
    """Give each new micro-batch of the landed feed to ``process`` until it has caught up.

    ``trigger(availableNow=True)`` processes every file present at start in
    micro-batches and stops; the next run resumes from ``checkpoint``.
    """
    query = (
        scan_feed_stream(spark, base_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_scan_stream(
    spark: SparkSession, base_dir: str, stream: ScanStream, checkpoint: str, files_per_batch: int | None = 1
) -> None:
    """Apply the landed feed to the stream's warehouse until it has caught up."""
    stream.changes = f"_changes/{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"
    follow_feed(spark, base_dir, stream.process, checkpoint, files_per_batch)
