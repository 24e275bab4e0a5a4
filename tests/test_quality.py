"""Every check passes where it should and fires on damaged input (damaged
and hand-built rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import quality
from scantrail.plans.model import Model, Sources

CFG = BuildConfig()
FLOOR = CFG.history_floor
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return Model.from_sources(Sources(spark, sf_small), CFG)


def test_unique_fires_on_duplicates(spark, model):
    assert quality.check_unique(model.stg_scans, "event_id").count() == 0
    doubled = model.stg_scans.unionByName(model.stg_scans.limit(3))
    assert quality.check_unique(doubled, "event_id").count() == 3


def test_not_null_report_fires(spark, model):
    tables = model.tables()
    assert quality.required_not_null_report(tables).count() == 0
    tables["stg_parcels"] = tables["stg_parcels"].withColumn("merchant_id", F.lit(None).cast("string"))
    rows = quality.required_not_null_report(tables).collect()
    assert [(r.model, r.column_name) for r in rows] == [("stg_parcels", "merchant_id")]


def test_accepted_values_fire_and_nulls_pass(spark, model):
    tables = model.tables()
    tables["stg_parcels"] = tables["stg_parcels"].withColumn(
        "service_level", F.when(F.col("parcel_id") == F.lit(tables["stg_parcels"].first().parcel_id), F.lit("Express")).otherwise(F.lit(None))
    )
    rows = quality.accepted_value_report(tables).collect()
    assert [(r.model, r.value, r.rows) for r in rows] == [("stg_parcels", "Express", 1)]


def test_relationships_report_unknown_gln(spark, model):
    rows = {(r.model, r.column_name) for r in quality.relationship_report(model.tables()).collect()}
    # The feed carries scans at a GLN absent from the location master.
    assert ("stg_scan_events", "location_gln") in rows


def test_freshness_levels(spark, model):
    newest = model.raw_scans.agg(F.max("record_time")).first()[0].replace(tzinfo=UTC)
    def status(hours):
        return quality.check_source_freshness(model.raw_scans, newest + dt.timedelta(hours=hours)).first().status
    assert [status(-1), status(6), status(6.5), status(24), status(25)] == ["pass", "pass", "warn", "warn", "error"]
    empty = model.raw_scans.limit(0)
    assert quality.check_source_freshness(empty, newest).first().status == "error"


def _landed(spark, n, hour):
    return spark.createDataFrame([(hour,)] * n, "landed_at timestamp")


def test_quarantine_rate_boundary(spark):
    hour = dt.datetime(2026, 6, 1, 9, 0)
    raw99, q1 = _landed(spark, 99, hour), _landed(spark, 1, hour)
    assert quality.check_quarantine_rate(raw99, q1).count() == 0
    raw98, q2 = _landed(spark, 98, hour), _landed(spark, 2, hour)
    assert [tuple(r) for r in quality.check_quarantine_rate(raw98, q2).collect()] == [(100, 2)]
    # Only the newest load counts.
    assert quality.check_quarantine_rate(raw98.unionByName(_landed(spark, 1, dt.datetime(2026, 6, 1, 10))), q2).count() == 0
    assert quality.check_quarantine_rate(raw99.limit(0), q1.limit(0)).count() == 0


def test_fact_covers_landed_fires_when_a_day_is_missing(spark, model):
    assert quality.check_fact_covers_landed(model.raw_scans, model.scan_fact, FLOOR).count() == 0
    day = model.scan_fact.first().event_date
    holed = model.scan_fact.filter(F.col("event_date") != F.lit(day))
    missing = quality.check_fact_covers_landed(model.raw_scans, holed, FLOOR)
    assert missing.count() == model.scan_fact.filter(F.col("event_date") == F.lit(day)).count()


def test_raw_covers_history_fires(spark, model):
    assert quality.check_raw_covers_history(model.raw_scans, model.scan_fact, FLOOR).count() == 0
    day = dt.date(2026, 6, 10)
    holed = model.raw_scans.filter(F.to_date(F.col("event_time")) != F.lit(day))
    assert quality.check_raw_covers_history(holed, model.scan_fact, FLOOR).count() == 1
    one_day = model.raw_scans.filter(F.to_date(F.col("event_time")) == F.lit(day))
    assert quality.check_raw_covers_history(one_day, model.scan_fact, FLOOR).count() == 1
    empty = model.raw_scans.limit(0)
    row = quality.check_raw_covers_history(empty, model.scan_fact.limit(0), FLOOR).collect()
    assert len(row) == 1 and row[0].last_published_day is None


def test_scanned_without_journey_fires(spark, model):
    assert quality.check_scanned_have_journeys(model.stg_parcels, model.scan_fact, model.journey).count() == 0
    dropped = model.journey.orderBy("parcel_id").limit(5)
    fewer = model.journey.join(dropped.select("parcel_id"), "parcel_id", "left_anti")
    assert quality.check_scanned_have_journeys(model.stg_parcels, model.scan_fact, fewer).count() == 5


def test_milestone_order_fires_on_missing_collection(spark, model):
    base = quality.check_milestone_order(model.journey).count()
    damaged = model.journey.withColumn("collected_ts", F.lit(None).cast("timestamp"))
    delivered = model.journey.filter("is_delivered").count()
    assert quality.check_milestone_order(damaged).count() == delivered and delivered > base


def test_rate_bounds_fire_on_inflated_counts(spark, model):
    assert quality.check_rate_bounds(model.mart).count() == 0
    bad = model.mart.withColumn("parcels_on_time", F.col("parcels_delivered") + 1)
    assert quality.check_rate_bounds(bad).count() == model.mart.count()


def test_identifier_leak_fires_on_unsalted_keys(spark, model):
    base = quality.check_identifier_leak(model.scan_fact).filter(F.col("reason") == "unsalted_parcel_key").count()
    unsalted = model.scan_fact.withColumn("parcel__fk", F.md5("parcel_id"))
    assert base == 0
    assert quality.check_identifier_leak(unsalted).filter(F.col("reason") == "unsalted_parcel_key").count() == model.scan_fact.count()


def test_lost_parcels_use_the_tables_newest_scan(spark):
    schema = "parcel_id string, last_scan_ts timestamp, is_delivered boolean, is_returned boolean"
    t0 = dt.datetime(2026, 8, 1)
    rows = [
        ("a", t0, True, False),
        ("b", t0 - dt.timedelta(days=14), False, False),
        ("c", t0 - dt.timedelta(days=14, seconds=1), False, False),
        ("d", t0 - dt.timedelta(days=30), False, True),
    ]
    out = [r.parcel_id for r in quality.check_lost_parcels(spark.createDataFrame(rows, schema)).collect()]
    assert out == ["c"]


def test_quality_report_has_81_checks(spark, model):
    tables = model.materialized().tables()
    singular = quality.singular_checks(tables, FLOOR, 0.01, 14)
    checks = quality.generic_checks(tables) + singular
    assert len(checks) == 81 and len({c.name for c in checks}) == 81
    report = quality.quality_report(tables, singular).collect()
    assert sorted(r.check for r in report) == sorted(c.name for c in checks)
    separately = {c.name: quality._count(c).first().failures for c in checks}
    assert {r.check: r.failures for r in report} == separately
    failed = {r.check for r in report if r.status == "fail"}
    assert "relationships_stg_scan_events_location_gln" in failed
    assert "unique_stg_scan_events_event_id" not in failed
