"""Staging projections: a closed, typed shape over each raw table.

Staging names only declared columns, so a field promoted into raw by schema
evolution never reaches the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.functions.parsing import utc_date

STG_SCAN_COLUMNS = (
    "event_id",
    "parcel_id",
    "event_ts",
    "event_date",
    "record_ts",
    "biz_step",
    "disposition",
    "location_gln",
    "read_point",
)


def stage_scan_events(raw_scans: DataFrame) -> DataFrame:
    """Typed times and the UTC event date; offset, landing time and evolved
    columns are dropped."""
    return raw_scans.select(
        "event_id",
        "parcel_id",
        F.col("event_time").alias("event_ts"),
        utc_date("event_time").alias("event_date"),
        F.col("record_time").alias("record_ts"),
        "biz_step",
        "disposition",
        "location_gln",
        "read_point",
    )


def stage_parcels(raw_parcels: DataFrame) -> DataFrame:
    return raw_parcels.select(
        "parcel_id",
        "merchant_id",
        "merchant_name",
        "merchant_segment",
        "merchant_tier",
        "service_level",
        F.col("weight_kg").cast("double").alias("weight_kg"),
        "origin_gln",
        "destination_gln",
        F.col("promised_delivery_at").alias("promised_delivery_ts"),
    )


def stage_locations(raw_locations: DataFrame) -> DataFrame:
    return raw_locations.select(
        F.col("gln").alias("location_gln"),
        F.col("name").alias("location_name"),
        "location_type",
        "city",
        "country",
    )


def stage_quarantine(quarantine: DataFrame) -> DataFrame:
    """Key, event id, typed event time (null when absent), violation, payload."""
    return quarantine.select(
        "quarantine_key",
        "event_id",
        F.col("event_time").cast("timestamp").alias("event_ts"),
        "violation",
        "payload",
    )
