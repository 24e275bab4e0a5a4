"""Metric boundaries on hand-built journeys and scorecard rows (made up for
the tests)."""

from __future__ import annotations

import datetime as dt

from scantrail.operators import metrics

JOURNEY = (
    "journey__sk string, merchant__fk string, service_level string, is_delivered boolean, is_on_time boolean, "
    "is_first_attempt_success boolean, has_exception boolean, is_returned boolean, hub_dwell_hours double, "
    "delivered_date date, delivery_attempts bigint"
)


def journeys(spark, rows):
    return spark.createDataFrame(rows, JOURNEY)


def test_group_with_nothing_delivered_has_null_rates(spark):
    df = journeys(spark, [("j1", "m", "standard", False, False, False, False, False, 3.0, None, 0)])
    row = metrics.service_metrics(df, ["merchant__fk"]).first()
    assert row.parcels_delivered == 0 and row.on_time_rate is None and row.first_attempt_rate is None
    assert row.avg_hub_dwell_hours == 3.0


def test_trend_keeps_days_with_twenty_deliveries(spark):
    mart = spark.createDataFrame(
        [(dt.date(2026, 6, 1), 19, 10), (dt.date(2026, 6, 2), 12, 12), (dt.date(2026, 6, 2), 8, 4)],
        "delivered_date date, parcels_delivered bigint, parcels_on_time bigint",
    )
    rows = metrics.daily_on_time_trend(mart, 20).collect()
    assert [(r.delivered_date, r.parcels_delivered, r.on_time_rate) for r in rows] == [(dt.date(2026, 6, 2), 20, 0.8)]


def test_dwell_of_exactly_eight_hours_is_short(spark):
    df = journeys(
        spark,
        [
            ("a", "m", "express", True, True, True, False, False, 8.0, dt.date(2026, 6, 1), 1),
            ("b", "m", "express", True, False, True, False, False, 8.01, dt.date(2026, 6, 1), 1),
            ("c", "m", "standard", True, False, True, False, False, 20.0, dt.date(2026, 6, 1), 1),
            ("d", "m", "express", True, False, True, False, False, None, dt.date(2026, 6, 1), 1),
        ],
    )
    rows = [(r.long_dwell, r.parcels, r.on_time_rate) for r in metrics.hub_dwell_effect(df).collect()]
    assert rows == [(False, 1, 1.0), (True, 1, 0.0)]


def test_exact_median_of_even_count(spark):
    df = journeys(
        spark,
        [(f"j{i}", "m", "express", True, True, True, False, False, h, dt.date(2026, 6, 1), 1) for i, h in enumerate([1.0, 2.0, 4.0, 10.0])]
        + [("x", "m", "express", True, True, True, False, False, None, dt.date(2026, 6, 1), 1)],
    )
    row = metrics.delivery_kpis(df).first()
    assert row.parcels == 5 and row.median_hub_dwell_hours == 3.0 and row.on_time_rate == 1.0


def test_periods_sum_to_the_journey_count(spark):
    df = journeys(
        spark,
        [
            ("a", "m", "express", True, True, True, False, False, 1.0, dt.date(2026, 6, 1), 1),
            ("b", "m", "express", True, False, False, False, False, 1.0, dt.date(2026, 6, 7), 2),
            ("c", "m", "express", False, False, False, False, False, None, None, 0),
        ],
    )
    out = metrics.service_metrics_by_period(df).collect()
    by_grain = {}
    for r in out:
        by_grain.setdefault(r.grain, 0)
        by_grain[r.grain] += r.journeys
    assert by_grain == {g: 3 for g in metrics.PERIOD_GRAINS}
    weeks = sorted((r.period_start, r.journeys) for r in out if r.grain == "week" and r.period_start)
    assert weeks == [(dt.date(2026, 6, 1), 2)]
    assert {r.period_start for r in out if r.grain == "quarter"} == {dt.date(2026, 4, 1), None}


def test_silent_days_and_spikes_after_a_constant_baseline_are_flagged(spark):
    first = dt.date(2026, 6, 1)
    day = lambda n: first + dt.timedelta(days=n)
    # Ten days of six scans, a silent day, six scans, then a spike; another
    # location stops after day 9.
    counts = {("a", day(n)): 6 for n in range(10)} | {("a", day(11)): 6, ("a", day(12)): 40}
    counts |= {("b", day(n)): 7 for n in range(10)}
    rows = [key for key, n in counts.items() for _ in range(n)]
    out = metrics.scan_volume_anomalies(spark.createDataFrame(rows, "location_gln string, event_date date")).collect()
    assert len(out) == 26
    assert {(r.location_gln, r.event_date, r.scans) for r in out if r.is_anomaly} == {
        ("a", day(10), 0), ("a", day(12), 40), ("b", day(10), 0), ("b", day(11), 0), ("b", day(12), 0)
    }


def test_last_scan_is_the_latest_event_and_unknown_codes_stay(spark):
    at = lambda hour: dt.datetime(2026, 6, 2, hour)
    journeys = spark.createDataFrame(
        [("p1", False, True, at(20)), ("p2", True, True, None)],
        "parcel_id string, is_returned boolean, is_delivered boolean, promised_delivery_ts timestamp",
    )
    scans = spark.createDataFrame(
        [
            ("p1", "e2", at(9), dt.date(2026, 6, 2), "shipping", "in_transit", "g1"),
            ("p1", "e3", at(9), dt.date(2026, 6, 2), "delivering", "in_transit", "g1"),
            ("p1", "e9", at(8), dt.date(2026, 6, 2), "receiving", "in_transit", "g1"),
            ("p2", "e4", at(7), dt.date(2026, 6, 2), "odd", None, "g9"),
        ],
        "parcel_id string, event_id string, event_ts timestamp, event_date date, biz_step string, "
        "disposition string, location_gln string",
    )
    steps = spark.createDataFrame([("delivering", "in_transit", "Delivered")], "biz_step string, disposition string, step_label string")
    places = spark.createDataFrame([("g1", "North")], "location_gln string, location_name string")
    out = metrics.parcel_status_lookup(journeys, scans, steps, places, dt.date(2026, 6, 1)).collect()
    assert sorted(map(tuple, out)) == [
        ("p1", "delivered", at(20), at(9), "delivering", "Delivered", "g1", "North"),
        ("p2", "returned", None, at(7), "odd", None, "g9", None),
    ]


def test_depot_counts_only_scans_at_the_parcels_destination(spark):
    day = dt.date(2026, 6, 2)
    scans = spark.createDataFrame(
        [
            ("p1", day, "shipping", "in_transit", "g1"),
            ("p1", day, "holding", "non_sellable_other", "g1"),
            ("p1", day, "shipping", "in_transit", "g1"),
            ("p2", day, "holding", "returned", "g1"),
            ("p2", day, "shipping", "in_transit", "g2"),
            ("p9", day, "shipping", "in_transit", "g1"),
        ],
        "parcel_id string, event_date date, biz_step string, disposition string, location_gln string",
    )
    parcels = spark.createDataFrame([("p1", "g1"), ("p2", "g1")], "parcel_id string, destination_gln string")
    places = spark.createDataFrame([("g2", "South")], "location_gln string, location_name string")
    out = metrics.depot_daily_workload(scans, parcels, places, dt.date(2026, 6, 1)).collect()
    assert list(map(tuple, out)) == [("g1", day, None, 4, 1, 1)]
