"""Master data: parcel and location snapshots, and the step vocabulary.

Snapshots are applied in ``snapshot_at`` order, so the stored row of a key is
the one from its latest snapshot; keys missing from a later snapshot stay.
There is no quarantine for master data: a missing required field fails the
load through ``raise_error`` evaluated on every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.functions.dedup import latest_per_key
from scantrail.functions.parsing import parse_instant

PARCEL_REQUIRED = ("parcel_id", "merchant_id", "service_level", "promised_delivery_at")
LOCATION_REQUIRED = ("gln", "name", "location_type")

RAW_PARCEL_COLUMNS = (
    "parcel_id",
    "merchant_id",
    "merchant_name",
    "merchant_segment",
    "merchant_tier",
    "service_level",
    "weight_kg",
    "origin_gln",
    "destination_gln",
    "promised_delivery_at",
    "landed_at",
)

RAW_LOCATION_COLUMNS = ("gln", "name", "location_type", "city", "country", "landed_at")

STEP_COLUMNS = ("biz_step", "disposition", "step_label", "step_category", "is_terminal", "step_sequence")


def _required(value: Column, table: str, name: str, missing: Column) -> Column:
    return F.when(missing, F.raise_error(F.lit(f"load of {table} refused: required column {name} is missing"))).otherwise(
        value
    )


def parse_parcel_snapshots(parcel_feed: DataFrame) -> DataFrame:
    """Typed parcel snapshot rows; fails on a missing required field."""
    promise = parse_instant("promised_delivery_at")
    cols = []
    for c in RAW_PARCEL_COLUMNS:
        if c == "landed_at":
            cols.append(F.col("snapshot_at").alias("landed_at"))
        elif c == "promised_delivery_at":
            raw = F.col(c)
            cols.append(_required(promise, "parcels", c, raw.isNull() | (raw == "") | promise.isNull()).alias(c))
        elif c in PARCEL_REQUIRED:
            cols.append(_required(F.col(c), "parcels", c, F.col(c).isNull() | (F.col(c) == "")).alias(c))
        elif c == "weight_kg":
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return parcel_feed.select(*cols)


def load_parcel_master(parcel_feed: DataFrame) -> DataFrame:
    """Raw parcel table: per parcel_id the row of its latest snapshot."""
    snapshots = parse_parcel_snapshots(parcel_feed)
    return latest_per_key(snapshots, ["parcel_id"], ["landed_at", "promised_delivery_at", "merchant_id"])


def parse_location_snapshots(location_feed: DataFrame) -> DataFrame:
    cols = []
    for c in RAW_LOCATION_COLUMNS:
        if c == "landed_at":
            cols.append(F.col("snapshot_at").alias("landed_at"))
        elif c in LOCATION_REQUIRED:
            cols.append(_required(F.col(c), "locations", c, F.col(c).isNull()).alias(c))
        else:
            cols.append(F.col(c))
    return location_feed.select(*cols)


def load_location_master(location_feed: DataFrame) -> DataFrame:
    """Raw location table: per GLN the row of its latest snapshot."""
    return latest_per_key(parse_location_snapshots(location_feed), ["gln"], ["landed_at", "name"])


def load_step_vocabulary(step_vocabulary: DataFrame) -> DataFrame:
    """The step vocabulary with declared types, one row per (step, disposition)."""
    typed = step_vocabulary.select(
        F.col("biz_step").cast("string"),
        F.col("disposition").cast("string"),
        F.col("step_label").cast("string"),
        F.col("step_category").cast("string"),
        F.col("is_terminal").cast("boolean"),
        F.col("step_sequence").cast("int"),
    )
    return typed.dropDuplicates(["biz_step", "disposition"])
