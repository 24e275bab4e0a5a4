"""Governance: column masking by policy tag and raw-data retention.

Masking is a projection for readers without access to the files: tagged
columns read as typed nulls for restricted roles, while salted surrogate
keys stay, so joins and counts by key are unchanged. Retention drops whole
landing-day partitions of the raw tables; modelled tables never expire.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.operators.quality import union_all

TRACKING_NUMBER_TAG = "tracking_number"

# Columns carrying the tracking number, per table, and their policy tag.
POLICY_TAGS: dict[str, dict[str, str]] = {
    "dim_parcel": {"parcel_id": TRACKING_NUMBER_TAG},
    "fct_parcel_scan": {"parcel_id": TRACKING_NUMBER_TAG},
    "parcel_milestones": {"parcel_id": TRACKING_NUMBER_TAG},
    "fct_parcel_journey": {"parcel_id": TRACKING_NUMBER_TAG},
    "stg_scan_events": {"parcel_id": TRACKING_NUMBER_TAG},
    "stg_quarantine": {"payload": TRACKING_NUMBER_TAG},
}

# Tables that readers are served; raw, staged and quarantined rows are not among them.
SERVED = (
    "dim_location",
    "dim_biz_step",
    "dim_merchant",
    "dim_parcel",
    "fct_parcel_scan",
    "parcel_milestones",
    "fct_parcel_journey",
    "service_performance_daily",
)

ROLES = ("analyst", "pipeline")
# Tags each role may not read.
RESTRICTED_TAGS: dict[str, frozenset[str]] = {
    "analyst": frozenset({TRACKING_NUMBER_TAG}),
    "pipeline": frozenset(),
}


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Record each column's policy tag in its metadata."""
    for col, tag in tags.items():
        if col in df.columns:
            df = df.withMetadata(col, {"policy_tag": tag})
    return df


def mask_columns(df: DataFrame, tags: Mapping[str, str], role: str) -> DataFrame:
    """The table as ``role`` may read it: restricted tagged columns are null.

    An empty tag set or an unknown role is refused.
    """
    if not tags:
        raise ValueError("masking needs a non-empty set of policy tags")
    if not role or role not in RESTRICTED_TAGS:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    hidden = RESTRICTED_TAGS[role]
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if tags.get(name) in hidden:
            cols.append(F.lit(None).cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return tag_columns(df.select(*cols), tags)


def mask_table(df: DataFrame, table: str, role: str) -> DataFrame:
    return mask_columns(df, POLICY_TAGS[table], role)


def serve_tables(
    tables: Mapping[str, DataFrame], role: str, tags: Mapping[str, Mapping[str, str]] = POLICY_TAGS
) -> dict[str, DataFrame]:
    """The served ones of ``tables`` as ``role`` may read them.

    Refused without a known role, and when a table shows a tracking number that no tag
    of it covers.
    """
    if not tags:
        raise ValueError("serving tables needs a non-empty set of policy tags")
    if role not in RESTRICTED_TAGS:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    served = {}
    for name in SERVED:
        df = tables[name]
        if "parcel_id" in df.columns and "parcel_id" not in tags.get(name, {}):
            raise ValueError(f"{name}.parcel_id has no policy tag")
        served[name] = mask_columns(df, tags[name], role) if tags.get(name) else df
    return served


def profile_served(
    tables: Mapping[str, DataFrame], role: str, tags: Mapping[str, Mapping[str, str]] = POLICY_TAGS
) -> DataFrame:
    """What each column of the served tables still shows to ``role``, in one pass over each table.

    ``visible_values`` are not null; ``exposed_values`` hold the row's true tracking number.
    """
    true_number = "true_number"
    marked = {
        name: df.withColumn(true_number, F.col("parcel_id")) if "parcel_id" in df.columns else df for name, df in tables.items()
    }
    profiles = []
    for name, df in serve_tables(marked, role, tags).items():
        columns = [c for c in df.columns if c != true_number]
        types = dict(df.dtypes)
        counts = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(columns):
            text = types[c] == "string" and true_number in df.columns
            exposed = F.count_if(F.col(c).contains(F.col(true_number))) if text else F.lit(0).cast("long")
            counts += [F.count(c).alias(f"visible{i}"), exposed.alias(f"exposed{i}")]
        each = [F.struct(F.lit(c).alias("name"), F.col(f"visible{i}"), F.col(f"exposed{i}")) for i, c in enumerate(columns)]
        each = [e.cast("struct<column_name:string,visible_values:long,exposed_values:long>") for e in each]
        rows = df.agg(*counts).select("rows", F.inline(F.array(*each)))
        profiles.append(rows.select(F.lit(name).alias("table_name"), "column_name", "rows", "visible_values", "exposed_values"))
    return union_all(profiles)


def retention_cutoff(as_of: dt.date | dt.datetime, days: int) -> dt.date:
    """First landing day that is kept: ``as_of`` minus ``days``."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return day - dt.timedelta(days=days)


def expired_partitions(raw: DataFrame, cutoff: dt.date, partition_col: str = "landed_date") -> list:
    """Landing days older than the cutoff (a small, bounded list of dates)."""
    rows = raw.select(partition_col).filter(F.col(partition_col) < F.lit(cutoff)).distinct().collect()
    return sorted(r[0] for r in rows)


def expire_summary(counts: Sequence[tuple[str, int, int]], spark) -> DataFrame:
    return spark.createDataFrame(list(counts), "raw_table string, rows_before bigint, rows_after bigint")
