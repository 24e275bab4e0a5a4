"""Promise alerts equal their plain-SQL statement, however the feed is split, and survive restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.jobs.reference_sql import REFERENCE_SQL
from scantrail.jobs.streams import stream_promise_alerts
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import TableStore, warehouse_root
from scantrail.streaming.promise_alerts import RAISED, PromiseAlerts
from tests.compare import assert_same, duck

SQL = REFERENCE_SQL["stream_promise_alerts"]


def test_whole_feed(spark, data_root):
    for tables in ("sf0.001", "odd"):
        path = os.path.join(data_root, tables)
        assert_same(stream_promise_alerts(spark, path), duck(path), SQL)


def test_batches_in_landing_order_with_a_replay_and_repeats(spark, sf_small):
    src = Sources(spark, sf_small)
    parcels = Model.from_sources(src, BuildConfig()).stg_parcels.checkpoint()
    store = TableStore(spark, warehouse_root(spark))
    landed = F.unix_seconds("fetched_at")
    first, second = src.scan_feed.select(landed.alias("s")).approxQuantile("s", [0.4, 0.7], 0.0)
    batches = [src.scan_feed.where(c) for c in (landed <= first, (landed > first) & (landed <= second), landed > second)]
    for number, batch in enumerate(batches):
        PromiseAlerts(store, parcels).process(batch, number)
        if number == 1:  # stopped before its batch was recorded
            PromiseAlerts(store, parcels).process(batch, number)
    PromiseAlerts(store, parcels).process(batches[0], 3)
    assert_same(PromiseAlerts(store, parcels).alerts(), duck(sf_small), SQL)
    raised = store.read(RAISED)
    assert raised.select("batch").distinct().count() >= 2 and raised.where("batch = 3").isEmpty()


def test_restart_reads_nothing_again(spark, sf_small):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = sorted(map(repr, stream_promise_alerts(spark, sf_small, warehouse).collect()))
    assert before == sorted(map(repr, stream_promise_alerts(spark, sf_small, warehouse).collect()))
    assert TableStore(spark, warehouse).read(RAISED).select("batch").distinct().count() == 1


def test_backlog_of_files_with_mixed_landing_times_raises_no_alert_too_early(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = Sources(spark, sf_small)
    src.scan_feed.repartition(3, "event_id").write.parquet(f"{base}/scan_feed")
    for name in ("parcel_feed", "location_feed", "step_vocabulary"):
        src.table(name).write.parquet(f"{base}/{name}")
    assert_same(stream_promise_alerts(spark, base), duck(sf_small), SQL)
