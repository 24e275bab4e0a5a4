"""Landed page documents: unwrapping, rejection and the round trip to the
row feed's shape (page bodies below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from scantrail.operators import contract
from scantrail.sources.pages import page_records_as_scan_feed, unwrap_feed_pages
from scantrail.sources.tables import FEED_PAGES_SCHEMA, read_source

T0 = dt.datetime(2026, 7, 1, 2, 0)


def pages(spark, *bodies):
    rows = [(i + 1, coll, T0, body) for i, (coll, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def test_unwrap_positions_and_rejections(spark):
    good = json.dumps({"events": [{"eventID": "a"}, {"eventID": "b", "n": 4.0}], "page": 3, "per_page": 2})
    dup = '{"events": [{"eventID": "a", "eventID": "a"}], "page": 1}'
    truncated = '{"events": [{"eventID": "a"'
    empty = json.dumps({"parcels": [], "page": 1})
    out = unwrap_feed_pages(pages(spark, ("events", good), ("events", dup), ("events", truncated), ("parcels", empty))).collect()
    got = sorted((r.page_id, r.page, r.position, json.loads(r.record) if r.record else None) for r in out)
    assert got == [
        (1, 3, 0, {"eventID": "a"}),
        (1, 3, 1, {"eventID": "b", "n": 4.0}),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_page_records_round_trip_to_the_row_feed(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    feed_pages = read_source(spark, sf, "feed_pages")
    from_pages = page_records_as_scan_feed(feed_pages)
    rows = read_source(spark, sf, "scan_feed")
    assert from_pages.count() > 0
    cols = [c for c in rows.columns if c not in ("fetched_at", "extra_json")]
    # Every page record is a record of the row feed (pages landed twice repeat them).
    assert from_pages.select(*cols).subtract(rows.select(*cols)).count() == 0
    with_extra = from_pages.filter(F.col("extra_json").isNotNull()).select("event_id", "feed_offset", "extra_json").collect()
    lookup = {(r.event_id, r.feed_offset): r.extra_json for r in rows.filter(F.col("extra_json").isNotNull()).collect()}
    for r in with_extra:
        assert json.loads(r.extra_json) == json.loads(lookup[(r.event_id, r.feed_offset)])
    classified = contract.classify_contract_violations(from_pages)
    assert classified.count() == from_pages.count()


def test_master_pages_match_snapshot_tables(spark, data_root):
    from scantrail.sources.pages import page_records_as_snapshots

    sf = os.path.join(data_root, "sf0.01")
    feed_pages = read_source(spark, sf, "feed_pages")
    for collection, table, key in (("parcels", "parcel_feed", "parcel_id"), ("locations", "location_feed", "gln")):
        snaps = page_records_as_snapshots(feed_pages, collection)
        landed = read_source(spark, sf, table)
        cols = [c for c in landed.columns if c != "snapshot_at"]
        assert snaps.count() > 0
        assert snaps.select(*cols).subtract(landed.select(*cols)).count() == 0
        assert snaps.filter(F.col(key).isNull()).count() == 0
