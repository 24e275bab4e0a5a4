"""Late-delivery features and risk, over the given tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract
from scantrail.operators.lateness import late_delivery_features, late_delivery_risk
from scantrail.plans.model import Model, Sources

LEARN_BEFORE = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def test_later_landings_change_only_the_outcome(spark, sf_small):
    src = Sources(spark, sf_small)
    m = Model.from_sources(src, BuildConfig())
    scans = contract.valid_scans(m.classified)
    before = late_delivery_features(scans, src.parcel_feed, m.journey).drop("is_late")
    # The same scans again, far in the future and at another place.
    later = scans.withColumns(
        {"landed_at": F.lit(dt.datetime(2027, 1, 1)), "feed_offset": F.col("feed_offset") + 10**9, "location_gln": F.lit("0")}
    )
    after = late_delivery_features(scans.unionByName(later), src.parcel_feed, m.journey).drop("is_late")
    assert before.count() > 50 and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_risk_ranks_late_parcels_higher(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.1"))
    m = Model.from_sources(src, BuildConfig())
    features = late_delivery_features(contract.valid_scans(m.classified), src.parcel_feed, m.journey).checkpoint()
    rows = late_delivery_risk(features, LEARN_BEFORE).collect()
    late = sorted(r.late_probability for r in rows if r.is_late)
    punctual = [r.late_probability for r in rows if not r.is_late]
    assert len(late) > 100 and all(0 <= r.late_probability <= 1 for r in rows)
    higher = sum(p > q for p in late for q in punctual) + sum(p == q for p in late for q in punctual) / 2
    assert higher / len(late) / len(punctual) >= 0.6
    assert abs(sum(r.late_probability for r in rows) - len(late)) / len(rows) < 0.05
    # The outcome of a scored parcel has no influence on any score.
    scored = F.coalesce(F.col("cutoff_ts") >= F.lit(LEARN_BEFORE), F.lit(True))
    turned = features.withColumn("is_late", F.when(scored, ~F.col("is_late")).otherwise(F.col("is_late")))
    again = {r.parcel__fk: r.late_probability for r in late_delivery_risk(turned, LEARN_BEFORE).collect()}
    assert all(abs(again[r.parcel__fk] - r.late_probability) < 1e-9 for r in rows)


def test_without_two_outcomes_all_get_the_same_probability(spark, sf_small):
    m = Model.from_sources(Sources(spark, sf_small), BuildConfig())
    features = late_delivery_features(contract.valid_scans(m.classified), Sources(spark, sf_small).parcel_feed, m.journey)
    features = features.withColumn("is_late", F.lit(True)).checkpoint()
    assert {r.late_probability for r in late_delivery_risk(features, LEARN_BEFORE).collect()} == {1.0}
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    assert {r.late_probability for r in late_delivery_risk(features, start).collect()} == {0.5}
