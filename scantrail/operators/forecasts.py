"""How many parcels each depot will send out for delivery, forecast every morning.

Each morning's forecast uses only what had landed by then. Every open parcel is in a
state: its last known step, whether it lies at its destination depot, and for how many
days. The forecast sums, over a depot's parcels, how often parcels in their state went out
on the same day so far.

Parcels are counted by state before days are laid out, so the table of days is bounded
by depots, states and days, however many parcels there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scantrail.functions.parsing import utc_date

#: Hour (UTC) at which each morning's forecast is made.
FORECAST_HOUR = 5
#: Parcels that have been in their state for more days than this are judged together.
LONGEST_WAIT = 14
STATE = ("biz_step", "disposition", "at_destination", "days_waiting")


def first_morning(landed: str) -> Column:
    """The first day on which a row that landed at this time is known to the forecast."""
    return F.date_add(utc_date(F.col(landed) - F.expr(f"interval {FORECAST_HOUR} hours")), 1)


def parcel_states(scans: DataFrame, parcel_feed: DataFrame, last_day: dt.date) -> DataFrame:
    """What was known of each open parcel, from ``first`` to ``last`` morning.

    Of the scans known by then, the one with the latest event time counts, and of the
    parcel's records the newest. Delivered and returned parcels have no state.
    """
    scan = F.struct("event_time", "event_id", "feed_offset", "biz_step", "disposition", "location_gln")
    record = F.struct("snapshot_at", "destination_gln")
    news = scans.select("parcel_id", first_morning("landed_at").alias("first"), scan.alias("scan")).unionByName(
        parcel_feed.select("parcel_id", first_morning("snapshot_at").alias("first"), record.alias("record")),
        allowMissingColumns=True,
    )
    mornings = news.groupBy("parcel_id", "first").agg(F.max("scan").alias("scan"), F.max("record").alias("record"))
    in_order = Window.partitionBy("parcel_id").orderBy("first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = mornings.select(
        "parcel_id",
        "first",
        F.coalesce(F.date_sub(F.lead("first").over(in_order), 1), F.lit(last_day)).alias("last"),
        F.max("scan").over(so_far).alias("scan"),
        F.max("record").over(so_far).alias("record"),
    )
    closed = (F.col("scan.biz_step") == "delivering") | (F.col("scan.disposition") == "returned")
    return known.where(
        F.col("record.destination_gln").isNotNull() & ~F.coalesce(closed, F.lit(False)) & (F.col("first") <= last_day)
    ).select(
        "parcel_id",
        "first",
        F.least("last", F.lit(last_day)).alias("last"),
        F.col("record.destination_gln").alias("destination_gln"),
        "scan.biz_step",
        "scan.disposition",
        F.coalesce(F.col("scan.location_gln") == F.col("record.destination_gln"), F.lit(False)).alias("at_destination"),
        F.coalesce(utc_date("scan.event_time"), utc_date("record.snapshot_at")).alias("since"),
    )


def forecast_depot_deliveries(
    scans: DataFrame,
    parcel_feed: DataFrame,
    locations: DataFrame,
    workload: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """One row for each day and depot: how many parcels went out for delivery
    (``workload``) and how many were expected that morning.

    ``scans`` are all valid records of the feed, repeats included. How often parcels
    in a state go out is counted over all earlier days, each as it was known on the next
    morning, so no later record changes a forecast. A state never seen before counts as
    one that stays.
    """
    waited = F.least(F.greatest(F.date_diff("day", "since"), F.lit(0)), F.lit(LONGEST_WAIT)).alias("days_waiting")
    states = parcel_states(scans, parcel_feed, last_day)
    alike = ("destination_gln", "biz_step", "disposition", "at_destination", "since")
    waiting = (
        states.groupBy(*alike, "first", "last")
        .agg(F.count(F.lit(1)).alias("parcels"))
        .select(*alike, "parcels", F.explode(F.sequence("first", "last")).alias("day"))
        .select("day", "destination_gln", "biz_step", "disposition", "at_destination", waited, "parcels")
    )
    went_out = (
        scans.where(F.col("biz_step") == "shipping")
        .select(
            "parcel_id",
            F.col("location_gln").alias("destination_gln"),
            utc_date("event_time").alias("day"),
            first_morning("landed_at").alias("known"),
        )
        .where(F.col("known") <= F.date_add("day", 1))
        .select("parcel_id", "destination_gln", "day")
        .distinct()
        .join(states, ["parcel_id", "destination_gln"])
        .where(F.col("day").between(F.col("first"), F.col("last")))
        .select("day", "biz_step", "disposition", "at_destination", waited, F.lit(1).alias("out"))
    )
    daily = (
        waiting.select("day", *STATE, F.col("parcels").alias("present"))
        .unionByName(went_out, allowMissingColumns=True)
        .groupBy(*STATE, "day")
        .agg(F.sum("present").alias("present"), F.coalesce(F.sum("out"), F.lit(0)).alias("out"))
    )
    earlier = Window.partitionBy(*STATE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    share = daily.select("day", *STATE, (F.sum("out").over(earlier) / F.sum("present").over(earlier)).alias("share"))
    same_state = [F.col(f"waiting.{c}").eqNullSafe(F.col(f"share.{c}")) for c in ("day", *STATE)]
    expected = (
        waiting.where(F.col("day") >= F.lit(first_day))
        .alias("waiting")
        .join(share.alias("share"), same_state)
        .groupBy(F.col("waiting.day").alias("event_date"), "destination_gln")
        .agg(F.sum(F.col("parcels") * F.coalesce("share.share", F.lit(0.0))).alias("expected"))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("event_date")
    depots = locations.where(F.col("location_type") == "depot").select(F.col("location_gln").alias("destination_gln"), days)
    actual = workload.select("event_date", "destination_gln", "parcels_out_for_delivery")
    return (
        depots.join(actual, ["event_date", "destination_gln"], "left")
        .join(expected, ["event_date", "destination_gln"], "left")
        .select(
            "event_date",
            "destination_gln",
            F.coalesce("parcels_out_for_delivery", F.lit(0)).cast("long").alias("parcels_out_for_delivery"),
            F.coalesce("expected", F.lit(0.0)).alias("forecast"),
        )
    )
