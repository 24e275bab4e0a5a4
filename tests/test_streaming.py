"""The feed as a stream: equals the batch result, resumes from its
checkpoint, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, facts
from scantrail.plans import ingest
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, warehouse_root
from scantrail.streaming.scan_stream import JOURNEY, MART, MILESTONES, ScanStream, run_scan_stream

CFG = BuildConfig()


@pytest.fixture(scope="module")
def landed_folder(spark, sf_small):
    """The small feed landed as three files, split by landing time, in a
    folder the stream watches."""
    feed = Sources(spark, sf_small).scan_feed
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(base, "scan_feed")
    secs = feed.select(F.unix_seconds("fetched_at").alias("s"))
    q1, q2 = secs.approxQuantile("s", [0.33, 0.66], 0.0)
    parts = [F.unix_seconds("fetched_at") <= q1, (F.unix_seconds("fetched_at") > q1) & (F.unix_seconds("fetched_at") <= q2), F.unix_seconds("fetched_at") > q2]
    for i, cond in enumerate(parts):
        feed.filter(cond).coalesce(1).write.parquet(os.path.join(base, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(base, f"part{i}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(base, f"part{i}", src), os.path.join(folder, f"landing-{i}.parquet"))
        os.utime(os.path.join(folder, f"landing-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return base


def _stream_store(spark, sf_small, maintain):
    store = TableStore(spark, warehouse_root(spark))
    src = Sources(spark, sf_small)
    ingest.load_master_tables(store, src.parcel_feed, src.location_feed, src.step_vocabulary)
    stream = ScanStream(store, CFG, maintain=maintain, parcels=store.read(ingest.RAW_PARCELS),
                        locations=store.read(ingest.RAW_LOCATIONS), steps=store.read(ingest.REF_STEPS))
    return store, stream


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_resumes(spark, sf_small, landed_folder):
    store, stream = _stream_store(spark, sf_small, "mart")
    checkpoint = f"{store.root}/_checkpoints/scan_stream"
    run_scan_stream(spark, landed_folder, stream, checkpoint)
    assert stream.batches == [0, 1, 2]
    model = Model.from_sources(Sources(spark, sf_small), CFG)
    raw = store.read(ingest.RAW_SCANS, merge_schema=True)
    assert rows(raw, contract.RAW_SCAN_COLUMNS) == rows(model.raw_scans, contract.RAW_SCAN_COLUMNS)
    assert rows(store.read(MILESTONES), facts.MILESTONE_COLUMNS) == rows(model.milestones, facts.MILESTONE_COLUMNS)
    assert rows(store.read(MART), facts.MART_COLUMNS) == rows(model.mart, facts.MART_COLUMNS)
    # A restart from the checkpoint finds nothing new and changes nothing.
    before = rows(raw, contract.RAW_SCAN_COLUMNS)
    run_scan_stream(spark, landed_folder, stream, checkpoint)
    assert stream.batches == [0, 1, 2]
    assert rows(store.read(ingest.RAW_SCANS, merge_schema=True), contract.RAW_SCAN_COLUMNS) == before


def test_replayed_batch_changes_nothing(spark, sf_small):
    store, stream = _stream_store(spark, sf_small, "milestones")
    batch = Sources(spark, sf_small).scan_feed
    stream.process(batch, 0)
    first = rows(store.read(ingest.RAW_SCANS, merge_schema=True), [*contract.RAW_SCAN_COLUMNS, "load_id"])
    ms = rows(store.read(MILESTONES), facts.MILESTONE_COLUMNS)
    stream.process(batch, 0)
    assert rows(store.read(ingest.RAW_SCANS, merge_schema=True), [*contract.RAW_SCAN_COLUMNS, "load_id"]) == first
    assert rows(store.read(MILESTONES), facts.MILESTONE_COLUMNS) == ms


class Crash(Exception):
    pass


@pytest.mark.parametrize("table", [ingest.RAW_SCANS, JOURNEY])
def test_batch_replayed_after_a_crash_gives_the_batch_result(spark, sf_small, table, monkeypatch):
    """The second batch moves scans to other parcels and stops after it has written ``table``."""
    store, stream = _stream_store(spark, sf_small, "mart")
    epc = F.get("epc_list", F.lit(0))
    feed = Sources(spark, sf_small).scan_feed.withColumn("epc", epc)
    few = feed.select("epc").filter("epc is not null").distinct().orderBy("epc").limit(8)
    feed = feed.join(few, "epc", "left_semi").drop("epc").coalesce(1).checkpoint()
    stream.process(feed, 0)
    # Made-up correction: scans of some delivered parcels turn out to belong to one other parcel.
    later = F.col("fetched_at") + F.expr("interval 30 days")
    moved = feed.filter("biz_step like '%deliver%' or feed_offset % 5 = 0").withColumns(
        {"fetched_at": later, "epc_list": F.array(F.lit("urn:epc:id:sscc:QVMOVED"))}
    )
    replace = store.replace_partitions

    def stops(name, *args, **kwargs):
        replace(name, *args, **kwargs)
        if name == table:
            raise Crash

    monkeypatch.setattr(store, "replace_partitions", stops)
    with pytest.raises(Crash):
        stream.process(moved, 1)
    monkeypatch.setattr(store, "replace_partitions", replace)
    stream.process(moved, 1)
    raw = store.read(ingest.RAW_SCANS, merge_schema=True)
    model = Model(spark, CFG, raw_scans=raw, raw_parcels=stream.parcels, raw_locations=stream.locations, steps=stream.steps)
    assert rows(store.read(MILESTONES), facts.MILESTONE_COLUMNS) == rows(model.milestones, facts.MILESTONE_COLUMNS)
    assert rows(store.read(MART), facts.MART_COLUMNS) == rows(model.mart, facts.MART_COLUMNS)


def test_files_of_one_hour_may_arrive_in_any_order(spark, sf_small):
    store, stream = _stream_store(spark, sf_small, "")
    scans = contract.valid_scans(contract.classify_feed(Sources(spark, sf_small).scan_feed)).select("feed_offset").limit(1)
    one = Sources(spark, sf_small).scan_feed.join(scans, "feed_offset", "left_semi").limit(1)
    for batch, offset in enumerate((9, 4, 11)):
        stream.process(one.withColumn("feed_offset", F.lit(offset).cast("long")), batch)
        assert [r.feed_offset for r in store.read(ingest.RAW_SCANS).collect()] == [max(offset, 9)]


@pytest.mark.parametrize("maintain", ["", "mart"])
def test_first_batch_is_written_once(spark, sf_small, maintain):
    store, stream = _stream_store(spark, sf_small, maintain)
    store.cleanup()
    stream.process(Sources(spark, sf_small).scan_feed, 0)
    staged = {column for path in store._staged for column in spark.read.parquet(path).columns}
    assert not staged & {"event_id", "last_scan_ts"}
