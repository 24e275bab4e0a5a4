"""Keys, durations, URN tails, time parsing and UTC dates on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.dedup import latest_of_repeats, repeated_keys
from scantrail.functions import duration_hours, latest_per_key, parse_instant, surrogate_key, urn_tail, utc_date
from scantrail.functions.parsing import first_epc, utc_hour
from scantrail.operators.dimensions import dim_date, weight_band


def test_surrogate_key_matches_known_digest(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 1), None)], "d date, n string")
    got = df.select(surrogate_key("s", "d", "n").alias("k")).first().k
    assert got == "a3afa38323c54460f47a0bb346cf5866"


def test_surrogate_key_keeps_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    keys = [r.k for r in df.select(surrogate_key("s", "x", "y", "z").alias("k")).collect()]
    assert keys[0] != keys[1]


def test_empty_salt_is_refused():
    with pytest.raises(ValueError):
        surrogate_key("", "x")
    with pytest.raises(ValueError):
        BuildConfig(key_salt="")


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [("2026-06-01T00:00:00.9Z", "2026-06-01T00:00:01.1Z"), ("2026-06-01T01:00:00Z", "2026-06-01T00:00:00Z"), (None, "2026-06-01T00:00:00Z")],
        "a string, b string",
    )
    out = [r.h for r in df.select(duration_hours(parse_instant("a"), parse_instant("b")).alias("h")).collect()]
    assert out[0] == pytest.approx(1 / 3600)
    assert out[1] == pytest.approx(-1.0)
    assert out[2] is None


def test_urn_tail_edge_cases(spark):
    df = spark.createDataFrame(
        [("urn:epc:id:sgln:123",), ("QV0000000001XZ",), ("urn:epcglobal:cbv:bizstep:",), ("",), (None,)], "u string"
    )
    assert [r.t for r in df.select(urn_tail("u").alias("t")).collect()] == ["123", "QV0000000001XZ", "", None, None]


def test_first_epc_of_empty_or_null_list_is_null(spark):
    df = spark.createDataFrame([(["a:1", "a:2"],), ([],), (None,)], "l array<string>")
    assert [r.e for r in df.select(first_epc("l").alias("e")).collect()] == ["a:1", None, None]


def test_event_date_is_the_utc_date(spark):
    df = spark.createDataFrame([("2026-06-01T23:30:00-02:00",), ("not-a-time",), ("",)], "t string")
    out = df.select(utc_date(parse_instant("t")).alias("d")).collect()
    assert [r.d for r in out] == [dt.date(2026, 6, 2), None, None]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-06-02T01:30:00Z",)], "t string")
        row = df.select(utc_date(parse_instant("t")).alias("d"), F.hour(utc_hour(parse_instant("t"))).alias("h")).first()
        assert row.d == dt.date(2026, 6, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weight_bands(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (10.0,), (None,)], "weight_kg double")
    assert [r.b for r in df.select(weight_band().alias("b")).collect()] == ["light", "medium", "heavy", "heavy"]


def test_calendar_attributes(spark):
    cal = dim_date(spark, dt.date(2026, 6, 1), dt.date(2026, 9, 1), "s")
    row = cal.filter(F.col("date_day") == F.lit(dt.date(2027, 1, 1))).first()
    assert (row.calendar_year, row.calendar_week, row.day_of_week, row.is_weekend) == (2027, 53, 4, False)
    days = cal.agg(F.min("date_day"), F.max("date_day"), F.count("*")).first()
    assert days[0] == dt.date(2026, 6, 1) and days[1] == dt.date(2027, 8, 31)
    assert days[2] == (dt.date(2027, 9, 1) - dt.date(2026, 6, 1)).days


def test_latest_per_key_is_order_independent(spark):
    rows = [("k", 1, "a"), ("k", 3, "b"), ("k", 2, "c"), ("j", None, "d"), ("j", 0, "e")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect())
    assert got == [("j", 0, "e"), ("k", 3, "b")]
    shuffled = spark.createDataFrame(list(reversed(rows)), "k string, o long, v string").repartition(3)
    assert sorted(tuple(r) for r in latest_per_key(shuffled, ["k"], ["o"]).collect()) == got


def test_only_rows_of_repeated_keys_are_grouped(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 1, "u"), (None, 2, "v")], "k string, o int, v string")
    repeated = repeated_keys(df, ["k"]).checkpoint()
    assert repeated.count() == 2
    got = {tuple(r) for r in latest_of_repeats(df, ["k"], ["o"], repeated).collect()}
    assert got == {("a", 3, "y"), ("b", 2, "z"), (None, 2, "v")}
