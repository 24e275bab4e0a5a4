"""Landed source tables, one Parquet dataset each.

- ``scan_feed``: one row per landed EPCIS ObjectEvent record.
- ``feed_pages``: the same feed landed as raw page documents.
- ``parcel_feed`` / ``location_feed``: daily master-data snapshots.
- ``step_vocabulary``: the 8-row business step reference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("epc_list", T.ArrayType(T.StringType())),
        T.StructField("event_time", T.StringType()),
        T.StructField("record_time", T.StringType()),
        T.StructField("biz_step", T.StringType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("biz_location", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("read_point", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("event_type", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time_zone_offset", T.StringType()),
        T.StructField("extra_json", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PARCEL_FEED_SCHEMA = T.StructType(
    [
        T.StructField("parcel_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_segment", T.StringType()),
        T.StructField("merchant_tier", T.StringType()),
        T.StructField("service_level", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("origin_gln", T.StringType()),
        T.StructField("destination_gln", T.StringType()),
        T.StructField("promised_delivery_at", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)

LOCATION_FEED_SCHEMA = T.StructType(
    [
        T.StructField("gln", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)

STEP_VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("biz_step", T.StringType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("step_label", T.StringType()),
        T.StructField("step_category", T.StringType()),
        T.StructField("is_terminal", T.BooleanType()),
        T.StructField("step_sequence", T.IntegerType()),
    ]
)

SOURCE_TABLES = {
    "scan_feed": SCAN_FEED_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "parcel_feed": PARCEL_FEED_SCHEMA,
    "location_feed": LOCATION_FEED_SCHEMA,
    "step_vocabulary": STEP_VOCABULARY_SCHEMA,
}


def source_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet`` or ``<base_dir>/<name>``."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    schema = SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(source_path(base_dir, name))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The step vocabulary from a CSV seed with a header, typed by its
    declared schema (four strings, a boolean, an int) rather than inferred."""
    return spark.read.csv(path, header=True, schema=STEP_VOCABULARY_SCHEMA, enforceSchema=False)
