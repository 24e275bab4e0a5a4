"""Facts and mart: scan transaction fact, parcel milestones, journey
accumulating snapshot and the daily service scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.functions.keys import duration_hours, surrogate_key
from scantrail.functions.parsing import utc_date

SCAN_FACT_COLUMNS = (
    "scan__sk",
    "parcel__fk",
    "location__fk",
    "biz_step__fk",
    "date__fk",
    "event_id",
    "parcel_id",
    "event_ts",
    "event_date",
    "record_ts",
    "read_point",
    "capture_lag_hours",
)

MILESTONE_COLUMNS = (
    "parcel_id",
    "label_created_ts",
    "collected_ts",
    "hub_arrival_ts",
    "hub_departure_ts",
    "out_for_delivery_ts",
    "delivered_ts",
    "returned_ts",
    "delivery_attempts",
    "exception_events",
    "scan_count",
    "last_scan_ts",
)

JOURNEY_COLUMNS = (
    "journey__sk",
    "parcel__fk",
    "merchant__fk",
    "origin_location__fk",
    "destination_location__fk",
    "delivered_date__fk",
    "parcel_id",
    "service_level",
    "weight_band",
    "label_created_ts",
    "collected_ts",
    "hub_arrival_ts",
    "hub_departure_ts",
    "out_for_delivery_ts",
    "delivered_ts",
    "returned_ts",
    "promised_delivery_ts",
    "last_scan_ts",
    "delivered_date",
    "total_transit_hours",
    "hub_dwell_hours",
    "first_mile_hours",
    "last_mile_hours",
    "weight_kg",
    "delivery_attempts",
    "exception_events",
    "scan_count",
    "is_delivered",
    "is_returned",
    "is_on_time",
    "is_first_attempt_success",
    "has_exception",
)

MART_COLUMNS = (
    "service_performance__sk",
    "delivered_date__fk",
    "destination_location__fk",
    "delivered_date",
    "destination_location_name",
    "destination_country",
    "service_level",
    "parcels_delivered",
    "parcels_on_time",
    "parcels_first_attempt",
    "parcels_with_exception",
    "delivery_attempts",
    "on_time_rate",
    "first_attempt_rate",
    "exception_rate",
    "avg_transit_hours",
    "avg_hub_dwell_hours",
    "avg_last_mile_hours",
)


def scan_fact_columns(salt: str) -> list[Column]:
    return [
        surrogate_key(salt, "event_id").alias("scan__sk"),
        surrogate_key(salt, "parcel_id").alias("parcel__fk"),
        surrogate_key(salt, "location_gln").alias("location__fk"),
        surrogate_key(salt, "biz_step", "disposition").alias("biz_step__fk"),
        surrogate_key(salt, "event_date").alias("date__fk"),
        F.col("event_id"),
        F.col("parcel_id"),
        F.col("event_ts"),
        F.col("event_date"),
        F.col("record_ts"),
        F.col("read_point"),
        duration_hours("event_ts", "record_ts").alias("capture_lag_hours"),
    ]


def fct_parcel_scan(stg_scans: DataFrame, salt: str, begin: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged scan on or after ``begin``, with hashed keys and
    capture lag. Every column depends on its own row only, so the fact is a
    shuffle-free projection and any event day can be built alone.

    ``keep`` carries staged columns (such as ``location_gln``) beside the
    fact columns for queries that group by them."""
    return stg_scans.filter(F.col("event_date") >= F.lit(begin)).select(*scan_fact_columns(salt), *keep)


def _first(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("event_ts")))


def milestone_scans(scan_fact: DataFrame, steps: DataFrame, locations: DataFrame, begin: dt.date) -> DataFrame:
    """Fact scans since ``begin`` that survive inner joins to the step and
    location dimensions (by their hashed keys), with the attributes the
    milestone rules need. Unknown step pairs or GLNs drop out here."""
    facts = scan_fact.filter(F.col("event_date") >= F.lit(begin)).select(
        "parcel_id", "event_id", "event_ts", "biz_step__fk", "location__fk"
    )
    step_attrs = steps.select(
        F.col("biz_step__sk").alias("biz_step__fk"), "biz_step", "disposition", "step_category", "step_sequence", "is_terminal"
    )
    loc_attrs = locations.select(F.col("location__sk").alias("location__fk"), "location_gln", "is_hub")
    return facts.join(step_attrs, "biz_step__fk", "inner").join(loc_attrs, "location__fk", "inner")


def milestone_aggregates(include_hub_gln: bool = False) -> list[Column]:
    step = F.col("biz_step")
    hub = F.col("is_hub")
    aggs = [
        _first(step == "commissioning").alias("label_created_ts"),
        _first(step == "receiving").alias("collected_ts"),
        _first((step == "arriving") & hub).alias("hub_arrival_ts"),
        _first((step == "departing") & hub).alias("hub_departure_ts"),
        _first(step == "shipping").alias("out_for_delivery_ts"),
        _first(step == "delivering").alias("delivered_ts"),
        _first(F.col("disposition") == "returned").alias("returned_ts"),
        F.count_if(step == "shipping").cast("long").alias("delivery_attempts"),
        F.count_if(F.col("step_category") == "exception").cast("long").alias("exception_events"),
        F.count(F.lit(1)).cast("long").alias("scan_count"),
        F.max("event_ts").alias("last_scan_ts"),
    ]
    if include_hub_gln:
        # The hub that set hub_arrival_ts: earliest arriving hub scan, then smallest GLN.
        first_arrival = F.min(
            F.when((step == "arriving") & hub, F.struct(F.col("event_ts"), F.col("location_gln")))
        )
        aggs.append(first_arrival["location_gln"].alias("hub_gln"))
    return aggs


def parcel_milestones(
    scan_fact: DataFrame, steps: DataFrame, locations: DataFrame, begin: dt.date, include_hub_gln: bool = False
) -> DataFrame:
    """Collapse each parcel's surviving scans into milestone times and counts.

    One pass: conditional ``min``/``count_if``/``max`` in a single partial +
    final hash aggregate on ``parcel_id``. Each milestone is the earliest
    qualifying scan, found independently.
    """
    scans = milestone_scans(scan_fact, steps, locations, begin)
    cols = list(MILESTONE_COLUMNS) + (["hub_gln"] if include_hub_gln else [])
    return scans.groupBy("parcel_id").agg(*milestone_aggregates(include_hub_gln)).select(*cols)


def journey_columns(salt: str) -> list[Column]:
    delivered = F.col("delivered_ts")
    delivered_date = utc_date(delivered)
    is_delivered = delivered.isNotNull()
    return [
        F.col("parcel__sk").alias("journey__sk"),
        F.col("parcel__sk").alias("parcel__fk"),
        F.col("merchant__fk"),
        F.col("origin_location__fk"),
        F.col("destination_location__fk"),
        F.when(is_delivered, surrogate_key(salt, delivered_date)).alias("delivered_date__fk"),
        F.col("parcel_id"),
        F.col("service_level"),
        F.col("weight_band"),
        F.col("label_created_ts"),
        F.col("collected_ts"),
        F.col("hub_arrival_ts"),
        F.col("hub_departure_ts"),
        F.col("out_for_delivery_ts"),
        F.col("delivered_ts"),
        F.col("returned_ts"),
        F.col("promised_delivery_ts"),
        F.col("last_scan_ts"),
        delivered_date.alias("delivered_date"),
        duration_hours("collected_ts", "delivered_ts").alias("total_transit_hours"),
        duration_hours("hub_arrival_ts", "hub_departure_ts").alias("hub_dwell_hours"),
        duration_hours("collected_ts", "hub_arrival_ts").alias("first_mile_hours"),
        duration_hours("out_for_delivery_ts", "delivered_ts").alias("last_mile_hours"),
        F.col("weight_kg"),
        F.col("delivery_attempts"),
        F.col("exception_events"),
        F.col("scan_count"),
        is_delivered.alias("is_delivered"),
        F.col("returned_ts").isNotNull().alias("is_returned"),
        F.coalesce(delivered <= F.col("promised_delivery_ts"), F.lit(False)).alias("is_on_time"),
        (is_delivered & (F.col("delivery_attempts") == 1)).alias("is_first_attempt_success"),
        (F.col("exception_events") >= 1).alias("has_exception"),
    ]


def fct_parcel_journey(parcels: DataFrame, milestones: DataFrame, salt: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per known, scanned parcel: the inner join of the parcel
    dimension and the milestones on ``parcel_id``, with durations and
    outcome flags. Always rebuilt from the current promise, so a corrected
    promise changes ``is_on_time`` without a new scan.

    Both sides come out of aggregates keyed on ``parcel_id``, so the join
    reuses their hash partitioning instead of shuffling again.
    """
    joined = parcels.join(milestones, "parcel_id", "inner")
    return joined.select(*journey_columns(salt), *keep)


def exact_mean_hours(hours: Column) -> Column:
    """Mean of an hours column built from whole seconds, summed as integers
    and divided once, so the result does not depend on summation order."""
    secs = F.round(hours * 3600).cast("long")
    return F.try_divide(F.sum(secs).cast("double"), F.count(secs).cast("double") * 3600.0)


def service_performance_daily(journeys: DataFrame, locations: DataFrame, salt: str) -> DataFrame:
    """Delivered parcels by delivery date, destination depot and service level.

    Returned and undelivered journeys are left out. Rates divide additive
    counts by ``parcels_delivered``; means skip nulls. Depots are named after
    the aggregate, so only its rows are joined; unknown depots drop out there.
    """
    delivered = journeys.filter(F.col("is_delivered"))
    dest = locations.select(
        F.col("location__sk").alias("destination_location__fk"),
        F.col("location_name").alias("destination_location_name"),
        F.col("country").alias("destination_country"),
    )
    grouped = (
        delivered.groupBy("delivered_date", "destination_location__fk", "service_level")
        .agg(
            F.count(F.lit(1)).cast("long").alias("parcels_delivered"),
            F.count_if("is_on_time").cast("long").alias("parcels_on_time"),
            F.count_if("is_first_attempt_success").cast("long").alias("parcels_first_attempt"),
            F.count_if("has_exception").cast("long").alias("parcels_with_exception"),
            F.sum("delivery_attempts").cast("long").alias("delivery_attempts"),
            exact_mean_hours(F.col("total_transit_hours")).alias("avg_transit_hours"),
            exact_mean_hours(F.col("hub_dwell_hours")).alias("avg_hub_dwell_hours"),
            exact_mean_hours(F.col("last_mile_hours")).alias("avg_last_mile_hours"),
        )
        .join(dest, "destination_location__fk", "inner")
    )
    n = F.col("parcels_delivered").cast("double")
    return grouped.select(
        surrogate_key(salt, "delivered_date", "destination_location__fk", "service_level").alias(
            "service_performance__sk"
        ),
        surrogate_key(salt, "delivered_date").alias("delivered_date__fk"),
        "destination_location__fk",
        "delivered_date",
        "destination_location_name",
        "destination_country",
        "service_level",
        "parcels_delivered",
        "parcels_on_time",
        "parcels_first_attempt",
        "parcels_with_exception",
        "delivery_attempts",
        (F.col("parcels_on_time") / n).alias("on_time_rate"),
        (F.col("parcels_first_attempt") / n).alias("first_attempt_rate"),
        (F.col("parcels_with_exception") / n).alias("exception_rate"),
        "avg_transit_hours",
        "avg_hub_dwell_hours",
        "avg_last_mile_hours",
    )
