"""Flatten EPCIS ObjectEvent records and carry their unmapped keys.

Parsing is a narrow, shuffle-free projection that runs inside whole-stage
code generation: URN tails use ``substring_index``, the first EPC uses
``get`` (null, never an error, on an empty list) and the open payload is read
with ``from_json`` into a string map.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.functions.parsing import first_epc, urn_tail

FLAT_COLUMNS = (
    "feed_offset",
    "event_id",
    "parcel_id",
    "event_time",
    "record_time",
    "biz_step",
    "disposition",
    "location_gln",
    "read_point",
    "landed_at",
)

# Loader-owned column names; a payload key that normalises to one of them
# (lower case, underscores removed) is renamed 'source_<key>'.
OWNED_NAMES = (
    "landedat",
    "eventid",
    "eventtime",
    "recordtime",
    "feedoffset",
    "parcelid",
    "bizstep",
    "disposition",
    "locationgln",
    "readpoint",
)

# Unmapped EPCIS fields that arrive as their own columns: payload key -> column.
UNMAPPED_FIELDS = (
    ("eventType", "event_type"),
    ("action", "action"),
    ("eventTimeZoneOffset", "event_time_zone_offset"),
)

# What the unmapped keys of a record are made from.
UNMAPPED_SOURCES = (*[column for _, column in UNMAPPED_FIELDS], "extra_json")


def flat_columns(feed: DataFrame) -> list[Column]:
    return [
        F.col("feed_offset").cast("long").alias("feed_offset"),
        F.col("event_id"),
        urn_tail(first_epc("epc_list")).alias("parcel_id"),
        F.col("event_time"),
        F.col("record_time"),
        urn_tail("biz_step").alias("biz_step"),
        urn_tail("disposition").alias("disposition"),
        urn_tail(F.col("biz_location.id")).alias("location_gln"),
        urn_tail(F.col("read_point.id")).alias("read_point"),
        F.col("fetched_at").alias("landed_at"),
    ]


def flatten_scan_records(feed: DataFrame) -> DataFrame:
    """Map each feed record's nine EPCIS fields to flat raw columns.

    One output row per input row, no filtering. Times stay as given text;
    ``landed_at`` is the landing time of the page that carried the record.
    """
    return feed.select(*flat_columns(feed))


def _is_owned(key: Column) -> Column:
    normalised = F.replace(F.lower(key), F.lit("_"), F.lit(""))
    return normalised.isin(*OWNED_NAMES)


# A private-use character that marks numbers and booleans while they are read as text.
MARK = "\ue0f1"
JSON_STRINGS = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"]++|"'
JSON_LITERALS = r"(-?[0-9][0-9.eE+-]*|true|false)"


def _extra_entries() -> Column:
    """The keys of ``extra_json`` with their values as text, literals marked.

    Literals are quoted before parsing, since the parser would write 1.10 as
    1.1. Text that is no JSON object is kept whole under ``extra_json``.
    """
    tokens = F.regexp_extract_all("extra_json", F.lit(JSON_STRINGS), F.lit(0))
    quoted = F.transform(
        tokens, lambda t: F.when(t.startswith('"'), t).otherwise(F.regexp_replace(t, JSON_LITERALS, f'"{MARK}$1"'))
    )
    parsed = F.map_entries(F.from_json(F.array_join(quoted, ""), "map<string,string>"))
    whole = F.array(F.struct(F.lit("extra_json").alias("key"), F.col("extra_json").alias("value")))
    return F.when(_no_extras(), F.array().cast("array<struct<key:string,value:string>>")).otherwise(
        F.coalesce(parsed, whole)
    )


def _no_extras() -> Column:
    return F.trim(F.coalesce("extra_json", F.lit(""))).isin("", "null")


def _all_fixed() -> Column:
    """Whether a record fills all unmapped EPCIS columns, as nearly all do."""
    return reduce(and_, [F.col(c).isNotNull() for _, c in UNMAPPED_FIELDS])


def _fixed_entries() -> Column:
    """The unmapped EPCIS columns that a record fills."""
    return F.filter(
        F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("value")) for k, c in UNMAPPED_FIELDS]),
        lambda e: e["value"].isNotNull(),
    )


def _unmapped_entries() -> Column:
    """Every unmapped key once, under the name that it is stored by.

    The three EPCIS columns come first and take precedence over a same-named
    key. Of other keys that share a name, the last one in the text holds.
    """
    extra = F.transform(
        F.filter(_extra_entries(), lambda e: ~e["key"].isin(*[k for k, _ in UNMAPPED_FIELDS])),
        lambda e: F.struct(
            F.when(_is_owned(e["key"]), F.concat(F.lit("source_"), e["key"])).otherwise(e["key"]).alias("key"),
            e["value"].alias("value"),
        ),
    )
    names = extra["key"]
    last = F.filter(extra, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.concat(_fixed_entries(), F.when(F.size(F.array_distinct(names)) == F.size(names), extra).otherwise(last))


def extras_column() -> Column:
    """Map of every unmapped payload key to its text: strings as is, numbers and
    booleans as they are written, arrays and objects as compact JSON text. A key
    that would overwrite a loader-owned column is renamed ``source_<key>``.
    Records without ``extra_json``, most of a feed, skip the JSON work.
    """
    usual = F.create_map(*[part for key, c in UNMAPPED_FIELDS for part in (F.lit(key), F.col(c))])
    fixed = F.when(_all_fixed(), usual).otherwise(F.map_from_entries(_fixed_entries()))
    return F.when(_no_extras(), fixed).otherwise(F.transform_values(
        F.map_from_entries(_unmapped_entries()),
        lambda k, v: F.regexp_replace(F.regexp_replace(v, f'"{MARK}([^"]*)"', "$1"), f"^{MARK}", ""),
    ))


def extras_kinds_column() -> Column:
    """Map of each key of ``extras_column`` to its JSON kind: 'number', 'boolean',
    'text' or 'null'."""
    usual = F.create_map(*[F.lit(part) for key, _ in UNMAPPED_FIELDS for part in (key, "text")])
    texts = F.transform_values(F.map_from_entries(_fixed_entries()), lambda k, v: F.lit("text"))
    return F.when(_no_extras(), F.when(_all_fixed(), usual).otherwise(texts)).otherwise(F.transform_values(
        F.map_from_entries(_unmapped_entries()),
        lambda k, v: F.when(v.isNull(), "null")
        .when(v.isin(f"{MARK}true", f"{MARK}false"), "boolean")
        .when(v.startswith(MARK), "number")
        .otherwise("text"),
    ))


def passthrough_unknown_fields(feed: DataFrame) -> DataFrame:
    """One row per feed record with its map of unmapped payload keys."""
    return feed.select(F.col("feed_offset").cast("long"), F.col("event_id"), extras_column().alias("extras"))
