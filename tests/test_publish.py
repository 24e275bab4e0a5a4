"""Published versions: what readers see while builds succeed, fail or crash."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import facts
from scantrail.plans.model import Model, Sources
from scantrail.plans.publish import FACT, BuildHeldBack, Versions
from scantrail.plans.store import TableStore, warehouse_root

COVERED = ["check_fact_covers_landed"]


def contents(tables):
    return {name: sorted(map(repr, df.drop("_built_at", "_run_id").collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def models(spark, sf_small):
    """The warehouse as it was on two days, with scans that landed late in between."""
    out = []
    for day in (dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc), dt.datetime(2026, 8, 20, tzinfo=dt.timezone.utc)):
        m = Model.from_sources(Sources(spark, sf_small, before=day), BuildConfig().with_(as_of=day))
        out.append(Model.from_sources(Sources(spark, sf_small, before=day), m.cfg, raw_scans=m.raw_scans.checkpoint()))
    return out


def test_readers_keep_the_last_sound_version(spark, models, monkeypatch):
    early, late = models
    versions = Versions(TableStore(spark, warehouse_root(spark)))
    with pytest.raises(LookupError):
        versions.tables()
    versions.publish_if_sound(versions.build(early), early, COVERED)
    first = contents(versions.tables())

    # Only one day is replaced, so the check finds all other scans that landed since.
    with pytest.raises(BuildHeldBack, match="check_fact_covers_landed") as held:
        versions.publish_if_sound(versions.build(late, [dt.date(2026, 7, 9)]), late, COVERED)
    assert held.value.failures["check_fact_covers_landed"] > 0
    assert versions.published() == 1 and versions.latest() == 2 and contents(versions.tables()) == first

    # A build that stops half way leaves nothing that a reader or the next build takes up.
    with monkeypatch.context() as patched:
        patched.setattr(facts, "service_performance_daily", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.build(late)
    assert versions.latest() == 2 and contents(versions.tables()) == first

    landed = late.scan_fact.join(versions.tables(2)[FACT], "event_id", "left_anti")
    days = [row[0] for row in landed.select("event_date").distinct().collect()]
    versions.publish_if_sound(versions.build(late, days), late, COVERED)
    assert versions.published() == 3
    shown = versions.tables()
    assert shown[FACT].select("event_id").exceptAll(late.scan_fact.select("event_id")).isEmpty()
    assert shown[FACT].count() == late.scan_fact.count()
    total = F.sum("parcels_delivered")
    assert shown["service_performance_daily"].agg(total).first() == late.mart.agg(total).first()

    assert versions.roll_back() == 1 and contents(versions.tables()) == first
    with pytest.raises(LookupError):
        versions.roll_back()


def test_a_version_without_scans_can_be_read(spark, models):
    versions = Versions(TableStore(spark, warehouse_root(spark)))
    m = models[0]
    none = Model(spark, m.cfg, raw_scans=m.raw_scans.limit(0), raw_parcels=m.raw_parcels, raw_locations=m.raw_locations, steps=m.steps)
    versions.publish(versions.build(none))
    assert {versions.tables()[name].count() for name in (FACT, "fct_parcel_journey")} == {0}
