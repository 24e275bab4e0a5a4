"""Conformed dimensions: location, business step, merchant, parcel, date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.functions.dedup import latest_per_key
from scantrail.functions.keys import surrogate_key


def dim_location(stg_locations: DataFrame, salt: str) -> DataFrame:
    """Keyed on GLN; ``is_hub`` exactly when the type is 'hub'."""
    return stg_locations.select(
        surrogate_key(salt, "location_gln").alias("location__sk"),
        "location_gln",
        "location_name",
        "location_type",
        "city",
        "country",
        F.coalesce(F.col("location_type") == F.lit("hub"), F.lit(False)).alias("is_hub"),
    )


def dim_biz_step(steps: DataFrame, salt: str) -> DataFrame:
    """Keyed on the pair (step, disposition): 'holding' is a failed attempt
    or a return depending on its disposition."""
    return steps.select(
        surrogate_key(salt, "biz_step", "disposition").alias("biz_step__sk"),
        "biz_step",
        "disposition",
        "step_label",
        "step_category",
        "is_terminal",
        "step_sequence",
    )


def dim_merchant(stg_parcels: DataFrame, salt: str) -> DataFrame:
    """Type 1 merchants: attributes of the merchant's parcel with the latest
    promise, ties to the greatest parcel id.

    Runs as a partially aggregated ``max_by``, so a merchant shipping a
    quarter of all parcels is reduced map-side before the shuffle.
    """
    latest = latest_per_key(
        stg_parcels.select(
            "merchant_id", "merchant_name", "merchant_segment", "merchant_tier", "promised_delivery_ts", "parcel_id"
        ),
        ["merchant_id"],
        ["promised_delivery_ts", "parcel_id"],
    )
    return latest.select(
        surrogate_key(salt, "merchant_id").alias("merchant__sk"),
        "merchant_id",
        "merchant_name",
        "merchant_segment",
        "merchant_tier",
    )


def weight_band(weight: str = "weight_kg"):
    w = F.col(weight)
    return F.when(w < 2, F.lit("light")).when(w < 10, F.lit("medium")).otherwise(F.lit("heavy"))


def dim_parcel(stg_parcels: DataFrame, salt: str) -> DataFrame:
    """Parcel keys, hashed merchant and route keys (a null GLN still hashes)
    and a weight band (a null weight is 'heavy')."""
    return stg_parcels.select(
        surrogate_key(salt, "parcel_id").alias("parcel__sk"),
        surrogate_key(salt, "merchant_id").alias("merchant__fk"),
        surrogate_key(salt, "origin_gln").alias("origin_location__fk"),
        surrogate_key(salt, "destination_gln").alias("destination_location__fk"),
        "parcel_id",
        "service_level",
        "weight_kg",
        weight_band().alias("weight_band"),
        "origin_gln",
        "destination_gln",
        "promised_delivery_ts",
    )


def _add_years(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:  # 29 February
        return d.replace(year=d.year + years, day=28)


def dim_date(spark: SparkSession, begin: dt.date, as_of: dt.date | dt.datetime, salt: str) -> DataFrame:
    """One row per day from ``begin`` up to, not including, ``as_of`` plus a year.

    The spine starts at the history floor, not at what raw still holds, so
    expiring raw partitions never orphans a fact's date key. Monday is day 0;
    the week is the ISO week beside the calendar year.
    """
    as_of_day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    end = _add_years(as_of_day, 1)
    days = (end - begin).days
    spine = spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(begin), F.col("id").cast("int")).alias("date_day")
    )
    return spine.select(
        surrogate_key(salt, "date_day").alias("date__sk"),
        "date_day",
        F.year("date_day").cast("long").alias("calendar_year"),
        F.quarter("date_day").cast("long").alias("calendar_quarter"),
        F.month("date_day").cast("long").alias("calendar_month"),
        F.weekofyear("date_day").cast("long").alias("calendar_week"),
        F.weekday("date_day").cast("long").alias("day_of_week"),
        (F.weekday("date_day") >= 5).alias("is_weekend"),
    )
