"""Which stored rows and values mention parcels that must be erased.

A text mentions a parcel if it holds the tracking number with no ASCII letter or digit
directly before or after, so each run of letters and digits in the text is looked up.
Erased numbers are kept as hashes, so that the list of them names no parcel itself.
Every lookup is a join; neither the list nor what mentions it passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.operators.evolve import snake_case_column

NUMBERS_SCHEMA = "length int, number_hash string"


@dataclass(frozen=True)
class Personal:
    """Where a table names parcels: rows go if their ``parcel_id`` is erased or one of
    ``texts`` mentions an erased parcel; of ``values``, a map, only such values go."""

    key: str
    texts: tuple[str, ...] = ()
    values: str | None = None


PERSONAL = {
    "raw_scan_events": Personal("event_id", ("event_id",), "extras"),
    "raw_scan_events_quarantine": Personal("quarantine_key", ("payload",)),
    "raw_parcels": Personal("parcel_id"),
    "stg_scan_events": Personal("event_id", ("event_id",)),
    "stg_parcels": Personal("parcel_id"),
    "stg_quarantine": Personal("quarantine_key", ("payload",)),
    "dim_parcel": Personal("parcel_id"),
    "fct_parcel_scan": Personal("event_id", ("event_id",)),
    "parcel_milestones": Personal("parcel_id"),
    "fct_parcel_journey": Personal("parcel_id"),
}


def _hash(number: str) -> Column:
    return F.sha2(F.col(number), 256)


def erased_numbers(parcels: DataFrame) -> DataFrame:
    """The length and hash of each ``parcel_id``."""
    return parcels.select(F.length("parcel_id").alias("length"), _hash("parcel_id").alias("number_hash")).distinct()


def _runs(text: Column) -> Column:
    """The runs of ASCII letters and digits in a text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)")), F.array().cast("array<string>"))


def found_numbers(rows: DataFrame, where: Personal, erased: DataFrame) -> DataFrame:
    """The rows' key and ``found``, the erased numbers that they mention; others have no row."""
    texts = [_runs(F.col(c)) for c in where.texts]
    if "parcel_id" in rows.columns:
        texts.append(F.array("parcel_id"))
    if where.values:
        values = F.coalesce(F.map_values(where.values), F.array().cast("array<string>"))
        texts.append(F.flatten(F.transform(values, _runs)))
    numbers = rows.select(where.key, F.explode(F.array_distinct(F.flatten(F.array(*texts)))).alias("number"))
    # Most runs have another length than tracking numbers, so few are hashed and shuffled.
    likely = numbers.withColumn("length", F.length("number")).join(
        F.broadcast(erased.select("length").distinct()), "length", "left_semi"
    )
    return (
        likely.withColumn("number_hash", _hash("number"))
        .join(erased, ["length", "number_hash"], "left_semi")
        .groupBy(where.key)
        .agg(F.collect_set("number").alias("found"))
    )


def marked(rows: DataFrame, where: Personal, found: DataFrame) -> DataFrame:
    """The rows with ``erase``, whether they go, and ``cleared``, how many of their values
    were made null.

    Payload keys that become one column clear together where the value that this column
    shows mentions an erased parcel, since another would show in its place.
    """
    mentions = lambda text: F.coalesce(F.arrays_overlap(_runs(text), F.col("found")), F.lit(False))
    gone = [mentions(F.col(c)) for c in where.texts]
    if "parcel_id" in rows.columns:
        gone.append(F.coalesce(F.array_contains("found", F.col("parcel_id")), F.lit(False)))
    erase = gone[0]
    for other in gone[1:]:
        erase = erase | other
    out = rows.join(found, where.key, "left").withColumn("erase", erase)
    if not where.values:
        return out.withColumn("cleared", F.lit(0)).drop("found")

    # Of the values that become one column, it shows the first in the order of their keys.
    entries = F.filter(F.map_entries(where.values), lambda e: e["value"].isNotNull())
    named = F.array_sort(
        F.transform(entries, lambda e: F.struct(snake_case_column(e["key"]).alias("column"), e["key"], e["value"]))
    )
    shown = F.filter(named, lambda e, i: (i == 0) | (F.get(named, i - 1)["column"] != e["column"]))
    columns = F.transform(F.filter(shown, lambda e: mentions(e["value"])), lambda e: e["column"])
    some = F.col("found").isNotNull() & ~F.col("erase") & F.col(where.values).isNotNull()
    out = out.withColumn("columns", F.when(some, columns).otherwise(F.array().cast("array<string>")))
    stays = lambda key, value: ~(mentions(value) | F.array_contains("columns", snake_case_column(key)))
    left = F.transform_values(where.values, lambda k, v: F.when(stays(k, v), v))
    return out.withColumns(
        {"cleared": F.size("columns"), where.values: F.when(some, left).otherwise(F.col(where.values))}
    ).drop("found", "columns")


def without_erased(rows: DataFrame, where: Personal, erased: DataFrame) -> DataFrame:
    """The rows and values that mention no erased parcel."""
    # Several copies of a key may mention different parcels; each is judged by all of them.
    found = found_numbers(rows, where, erased)
    return marked(rows, where, found).where(~F.col("erase")).select(*rows.columns)
