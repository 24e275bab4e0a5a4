"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import metrics
from scantrail.plans.model import Model, Sources


def model(spark, data_root, sf="sf0.01"):
    return Model.from_sources(Sources(spark, os.path.join(data_root, sf)), BuildConfig())


def test_active_parcels_within_five_percent(spark, data_root):
    m = model(spark, data_root)
    approx = metrics.approx_daily_active_parcels(m.scan_fact_wide)
    exact = m.scan_fact_wide.groupBy("location_gln", "event_date").agg(
        F.count_distinct("parcel_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["location_gln", "event_date"], "full").collect()
    assert rows and all(r.scans == r.n for r in rows)
    assert all(abs(r.approx_parcels - r.exact) <= 0.05 * r.exact for r in rows)


def test_dwell_percentiles_rank_within_one_percent(spark, data_root):
    m = model(spark, data_root)
    approx = {(r.hub_gln, r.service_level): r for r in metrics.approx_dwell_percentiles(m.journey_with_hub).collect()}
    values = (
        m.journey_with_hub.filter(F.col("is_delivered") & F.col("hub_dwell_hours").isNotNull())
        .groupBy("hub_gln", "service_level")
        .agg(F.sort_array(F.collect_list("hub_dwell_hours")).alias("v"))
        .collect()
    )
    assert values
    for r in values:
        got = approx[(r.hub_gln, r.service_level)]
        n = len(r.v)
        assert got.parcels == n
        for q, p in ((0.5, got.p50_hours), (0.9, got.p90_hours), (0.99, got.p99_hours)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == p]
            assert ranks, f"{p} is not a value of the group"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_scan_volume_anomalies_score_against_history(spark, data_root):
    m = model(spark, data_root)
    out = metrics.scan_volume_anomalies(m.scan_fact_wide).collect()
    daily = {(r.location_gln, r.event_date): r.scans for r in out}
    for r in out[:200]:
        history = [daily[(r.location_gln, d)] for (g, d) in daily if g == r.location_gln and 1 <= (r.event_date - d).days <= 28]
        assert r.baseline_days == len(history)
        if len(history) >= 2:
            mean = sum(history) / len(history)
            assert abs(r.baseline_mean - mean) < 1e-9
        outage = r.scans == 0 and r.baseline_days > 0 and r.baseline_mean >= 5.0
        assert r.is_anomaly is (r.baseline_days >= 7 and (abs(r.z_score) > 3.0 or outage))
