"""Open schema: promote unmapped payload keys to typed snake_case columns.

Key discovery is a distributed aggregate over the key -> JSON type map of
each row; only the small list of (column, type) pairs reaches the driver.
Keys that normalise to the same snake_case name share a column. A column is
double when every non-null value was a JSON number, boolean when every one
was a boolean, else string (arrays and objects as compact JSON text).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.operators.flatten import UNMAPPED_FIELDS


def snake_case(name: str) -> str:
    """sensorTempC -> sensor_temp_c; source_parcelID -> source_parcel_id."""
    s = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()
    return re.sub(r"_+", "_", s)


def snake_case_column(key: Column) -> Column:
    """The same rule as ``snake_case``, evaluated on executors."""
    spaced = F.regexp_replace(key, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.regexp_replace(F.lower(spaced), "_+", "_")


def discover_columns(df: DataFrame, kinds_col: str = "extras_kinds") -> list[tuple[str, list[str], str]]:
    """(column, source keys, type) for every key seen in ``kinds_col``.

    Runs as one distributed aggregate; the result is bounded by the number of
    distinct payload keys.
    """
    entries = df.select(F.explode(F.col(kinds_col)).alias("key", "kind"))
    per_key = entries.groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    rows = (
        per_key.select(snake_case_column(F.col("key")).alias("column"), "key", "kinds")
        .groupBy("column")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"), F.array_distinct(F.flatten(F.collect_list("kinds"))).alias("kinds"))
        .collect()
    )
    out = []
    for r in sorted(rows, key=lambda r: r.column):
        kinds = set(r.kinds) - {"null"}
        if kinds == {"number"}:
            typ = "double"
        elif kinds == {"boolean"}:
            typ = "boolean"
        else:
            typ = "string"
        out.append((r.column, list(r.keys), typ))
    return out


def promoted_value(keys: list[str], typ: str, extras_col: str = "extras") -> Column:
    text = F.coalesce(*[F.col(extras_col)[k] for k in keys]) if len(keys) > 1 else F.col(extras_col)[keys[0]]
    if typ == "string":
        return text
    return text.try_cast(typ)


def evolve_raw_schema(raw: DataFrame, extras_col: str = "extras", kinds_col: str = "extras_kinds", keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Raw rows with every unmapped key promoted to a typed column.

    Rows lacking a key read null. ``keep`` lists the raw columns to carry.
    """
    columns = discover_columns(raw, kinds_col)
    promoted = [promoted_value(keys, typ, extras_col).alias(name) for name, keys, typ in columns if name not in keep]
    return raw.select(*keep, *promoted)


def evolved_raw_scans(raw: DataFrame, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Stored raw scans with every promoted payload key typed over the whole
    table. Loads keep the keys in a map; columns and types are decided here."""
    columns = discover_columns(raw, "extras_kinds")
    # The unmapped EPCIS fields come first, then other payload keys by name.
    first = [c for _, c in UNMAPPED_FIELDS]
    columns = sorted(columns, key=lambda c: (first.index(c[0]) if c[0] in first else len(first), c[0]))
    typed = [promoted_value(keys, typ).alias(name) for name, keys, typ in columns if name not in keep]
    return raw.select(*keep, *typed)
