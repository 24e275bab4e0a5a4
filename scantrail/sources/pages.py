"""Landed page documents: ``{<collection>: [records], page, per_page, ...}``.

Each body is parsed once into a VARIANT. ``try_parse_json`` rejects invalid
JSON and any object with a repeated key, so a truncated body or a record
with a duplicated field fails its whole page, which is reported as one row
with null position and record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLECTIONS = ("events", "parcels", "locations")


def unwrap_feed_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each valid page; one null row per rejected page.

    ``position`` is the record's 0-based index in the page, ``page`` the
    envelope's page number and ``record`` the element as compact JSON.
    Pages landed twice are both unwrapped; nothing is deduplicated here.
    """
    doc = F.try_parse_json(F.col("body"))
    records = None
    for name in COLLECTIONS:
        arr = F.try_variant_get(F.col("_doc"), f"$.{name}", "array<variant>")
        records = (
            F.when(F.col("collection") == name, arr)
            if records is None
            else records.when(F.col("collection") == name, arr)
        )
    parsed = pages.select("page_id", "collection", doc.alias("_doc"))
    shaped = parsed.select(
        "page_id",
        "collection",
        F.try_variant_get(F.col("_doc"), "$.page", "bigint").alias("page"),
        F.col("_doc").isNull().alias("_rejected"),
        records.alias("_records"),
    )
    # A rejected page explodes a single placeholder so it is reported once.
    items = F.when(F.col("_rejected"), F.array(F.lit(None).cast("variant"))).otherwise(F.col("_records"))
    exploded = shaped.select("page_id", "collection", "page", "_rejected", F.posexplode(items).alias("_pos", "_rec"))
    return exploded.select(
        "page_id",
        "collection",
        F.when(~F.col("_rejected"), F.col("page")).alias("page"),
        F.when(~F.col("_rejected"), F.col("_pos")).cast("int").alias("position"),
        F.when(~F.col("_rejected"), F.to_json(F.col("_rec"))).alias("record"),
    )


# Feed record keys (camelCase, as the transport sends them) -> feed columns.
EVENT_KEYS = (
    ("feedOffset", "feed_offset", "bigint"),
    ("eventID", "event_id", "string"),
    ("epcList", "epc_list", "array<string>"),
    ("eventTime", "event_time", "string"),
    ("recordTime", "record_time", "string"),
    ("bizStep", "biz_step", "string"),
    ("disposition", "disposition", "string"),
    ("bizLocation", "biz_location", "struct<id:string>"),
    ("readPoint", "read_point", "struct<id:string>"),
    ("eventType", "event_type", "string"),
    ("action", "action", "string"),
    ("eventTimeZoneOffset", "event_time_zone_offset", "string"),
)


def unwrap_with_landing(pages: DataFrame, collection: str) -> DataFrame:
    """Records of one collection from valid pages, with the page's landing time."""
    records = unwrap_feed_pages(pages).filter(
        (F.col("collection") == collection) & F.col("record").isNotNull()
    )
    landed = pages.select("page_id", "fetched_at")
    return records.join(landed, "page_id", "inner")


def page_records_as_scan_feed(pages: DataFrame) -> DataFrame:
    """Event records of the landed pages in the row feed's shape.

    Known keys become the feed's typed columns; every other key is kept in
    ``extra_json`` (a JSON object, null when there is none), so the records
    can go through the same contract, quarantine and merge as the row feed.
    """
    records = unwrap_with_landing(pages, "events")
    schema = "struct<" + ",".join(f"{k}:{t}" for k, _, t in EVENT_KEYS) + ">"
    parsed = F.from_json(F.col("record"), schema)
    others = F.map_filter(
        F.from_json(F.col("record"), "map<string,variant>"), lambda k, v: ~k.isin(*[k for k, _, _ in EVENT_KEYS])
    )
    extra = F.when(F.cardinality(others) > 0, F.to_json(others))
    return records.select(
        *[parsed[k].alias(c) for k, c, _ in EVENT_KEYS],
        extra.alias("extra_json"),
        F.col("fetched_at"),
    )


# Master record fields and types, per page collection.
MASTER_FIELDS = {
    "parcels": (
        ("parcel_id", "string"),
        ("merchant_id", "string"),
        ("merchant_name", "string"),
        ("merchant_segment", "string"),
        ("merchant_tier", "string"),
        ("service_level", "string"),
        ("weight_kg", "double"),
        ("origin_gln", "string"),
        ("destination_gln", "string"),
        ("promised_delivery_at", "string"),
    ),
    "locations": (
        ("gln", "string"),
        ("name", "string"),
        ("location_type", "string"),
        ("city", "string"),
        ("country", "string"),
    ),
}


def page_records_as_snapshots(pages: DataFrame, collection: str) -> DataFrame:
    """Parcel or location records of the landed pages as master snapshots:
    the typed fields plus ``snapshot_at``, the landing time of their page."""
    fields = MASTER_FIELDS[collection]
    records = unwrap_with_landing(pages, collection)
    parsed = F.from_json(F.col("record"), "struct<" + ",".join(f"{n}:{t}" for n, t in fields) + ">")
    return records.select(*[parsed[n].alias(n) for n, _ in fields], F.col("fetched_at").alias("snapshot_at"))
