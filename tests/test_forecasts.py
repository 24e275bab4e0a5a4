"""Forecasts of depot deliveries beat the plain weekly mean and know nothing of the future."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.jobs.queries import FORECAST_DAYS, forecast_depot_deliveries
from scantrail.operators import contract, forecasts, metrics
from scantrail.plans.model import Model, Sources


def test_closer_than_the_mean_of_the_week_before(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    m = Model.from_sources(Sources(spark, path), BuildConfig())
    load = metrics.depot_daily_workload(m.stg_scans, m.dim_parcel, m.dim_location, dt.date(2026, 6, 1))
    actual = {(r.destination_gln, r.event_date): r.parcels_out_for_delivery for r in load.collect()}
    rows = forecast_depot_deliveries(spark, path).collect()
    depots = m.dim_location.where("location_type = 'depot'").count()
    assert len(rows) == depots * ((FORECAST_DAYS[1] - FORECAST_DAYS[0]).days + 1)
    own = week = 0.0
    for r in rows:
        assert r.parcels_out_for_delivery == actual.get((r.destination_gln, r.event_date), 0) and r.forecast >= 0
        before = [actual.get((r.destination_gln, r.event_date - dt.timedelta(days=n)), 0) for n in range(1, 8)]
        own += abs(r.forecast - r.parcels_out_for_delivery)
        week += abs(sum(before) / 7 - r.parcels_out_for_delivery)
    assert own <= 0.5 * week


def test_later_rows_change_no_forecast(spark, sf_small):
    day = dt.date(2026, 7, 20)
    morning = dt.datetime(2026, 7, 20, 5, tzinfo=dt.timezone.utc)

    def on_that_day(before):
        src = Sources(spark, sf_small, before=before)
        m = Model.from_sources(src, BuildConfig())
        load = metrics.depot_daily_workload(m.stg_scans, m.dim_parcel, m.dim_location, dt.date(2026, 6, 1))
        places = Model.from_sources(Sources(spark, sf_small), BuildConfig()).dim_location
        out = forecasts.forecast_depot_deliveries(
            contract.valid_scans(m.classified), src.parcel_feed, places, load, dt.date(2026, 7, 15), dt.date(2026, 8, 1)
        )
        return {r.destination_gln: round(r.forecast, 9) for r in out.where(F.col("event_date") == F.lit(day)).collect()}

    known = on_that_day(morning)
    assert sum(known.values()) > 0 and known == on_that_day(None)
