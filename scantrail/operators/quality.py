"""Data-quality checks. Each check returns its offending rows; empty passes.

Generic checks (unique, not null, accepted values, relationships) take
column names and work on any table. Singular checks encode one invariant of
the warehouse each. ``quality_report`` runs the whole suite as one Spark job:
every check's failure count is a small aggregate, and the counts are unioned
into a single (check, model, failures, status) table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.functions.parsing import utc_date, utc_hour
from scantrail.operators.contract import VIOLATIONS

# Accepted value lists.
BIZ_STEPS = ("commissioning", "receiving", "departing", "arriving", "shipping", "holding", "delivering")
SERVICE_LEVELS = ("express", "standard", "economy")
LOCATION_TYPES = ("depot", "hub")
STEP_CATEGORIES = ("origin", "linehaul", "delivery", "exception")
MERCHANT_TIERS = ("enterprise", "mid_market", "small_business")


# -- generic checks ------------------------------------------------------------


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values seen more than once, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, null_rows) for each column, from one fused aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(model).alias("model"), F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)")
    )


def check_accepted_values(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """(model, column_name, value, rows) for values outside the list; nulls pass."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows")
    )


def check_relationships(child: DataFrame, model: str, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(model, column_name, value, rows) for non-null foreign keys with no parent.

    The child is reduced to its distinct keys (partial aggregate) before the
    anti join, so a hot key costs one row per task in the shuffle.
    """
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_k"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    parents = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    return keys.join(parents, "_k", "left_anti").select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col("_k").cast("string").alias("value"), "rows"
    )


# -- freshness -----------------------------------------------------------------


def check_source_freshness(raw_scans: DataFrame, as_of: dt.datetime, warn_hours: float = 6.0, error_hours: float = 24.0) -> DataFrame:
    """One row: newest accepted record time, its age at ``as_of`` and a status.

    'pass' up to ``warn_hours`` (negative included), 'warn' up to
    ``error_hours``, 'error' beyond or when there is no scan.
    """
    newest = raw_scans.agg(F.max("record_time").alias("newest_record_ts"))
    age = (F.lit(as_of).cast("timestamp").cast("long") - F.unix_seconds(F.col("newest_record_ts"))).cast("double") / 3600.0
    status = (
        F.when(F.col("newest_record_ts").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= warn_hours, F.lit("pass"))
        .when(F.col("age_hours") <= error_hours, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return newest.withColumn("age_hours", age).withColumn("status", status)


# -- singular checks -------------------------------------------------------------


def check_quarantine_rate(raw_scans: DataFrame, quarantine: DataFrame, max_rate: float = 0.01) -> DataFrame:
    """Landed and quarantined counts of the newest load (an hour of landing
    time over both tables) when it quarantined more than ``max_rate``."""
    landed = raw_scans.select(utc_hour("landed_at").alias("load_hour"), F.lit(0).alias("q")).unionByName(
        quarantine.select(utc_hour("landed_at").alias("load_hour"), F.lit(1).alias("q"))
    )
    per_load = landed.groupBy("load_hour").agg(
        F.count(F.lit(1)).cast("long").alias("rows_landed"), F.sum("q").cast("long").alias("rows_quarantined")
    )
    newest = per_load.agg(F.max_by(F.struct("rows_landed", "rows_quarantined"), "load_hour").alias("s"))
    return newest.select("s.rows_landed", "s.rows_quarantined").filter(
        F.col("rows_quarantined") > F.lit(max_rate) * F.col("rows_landed")
    )


def check_fact_covers_landed(raw_scans: DataFrame, scan_fact: DataFrame, begin: dt.date) -> DataFrame:
    """Raw scans on or after ``begin`` whose event id the fact lacks."""
    raw = raw_scans.select("event_id", utc_date("event_time").alias("event_date")).filter(
        F.col("event_date") >= F.lit(begin)
    )
    return raw.join(scan_fact.select("event_id"), "event_id", "left_anti")


def check_raw_covers_history(raw_scans: DataFrame, scan_fact: DataFrame, begin: dt.date) -> DataFrame:
    """One row when raw misses any event day from ``begin`` through the
    fact's last published day, or holds no scan in that range."""
    last = scan_fact.agg(F.max("event_date").alias("last_published_day"))
    days = raw_scans.select(utc_date("event_time").alias("d")).filter(F.col("d") >= F.lit(begin))
    in_range = days.join(F.broadcast(last), F.col("d") <= F.col("last_published_day"), "inner")
    stats = in_range.agg(
        F.count(F.lit(1)).cast("long").alias("event_count"), F.count_distinct("d").cast("long").alias("covered_days")
    )
    expected = F.datediff(F.col("last_published_day"), F.lit(begin)) + 1
    return (
        stats.crossJoin(last)
        .filter((F.col("event_count") == 0) | F.col("last_published_day").isNull() | (F.col("covered_days") < expected))
        .select("event_count", "covered_days", "last_published_day")
    )


def check_scanned_have_journeys(parcels: DataFrame, scan_fact: DataFrame, journeys: DataFrame) -> DataFrame:
    """Known parcels with scans but no journey."""
    known = parcels.select("parcel_id").distinct()
    scanned = known.join(scan_fact.select("parcel_id"), "parcel_id", "left_semi")
    return scanned.join(journeys.select("parcel_id"), "parcel_id", "left_anti")


def check_journey_scan_counts(scan_fact: DataFrame, journeys: DataFrame, begin: dt.date) -> DataFrame:
    """Parcels whose journey scan count differs from the fact's count."""
    fact_counts = (
        scan_fact.filter(F.col("event_date") >= F.lit(begin))
        .groupBy("parcel_id")
        .agg(F.count(F.lit(1)).cast("long").alias("fact_scans"))
    )
    j = journeys.select("parcel_id", F.col("scan_count").cast("long").alias("journey_scans"))
    joined = j.join(fact_counts, "parcel_id", "left").select(
        "parcel_id", F.coalesce(F.col("fact_scans"), F.lit(0).cast("long")).alias("fact_scans"), "journey_scans"
    )
    return joined.filter(F.col("fact_scans") != F.col("journey_scans"))


MILESTONE_ORDER_COLUMNS = (
    "parcel_id",
    "collected_ts",
    "hub_arrival_ts",
    "hub_departure_ts",
    "out_for_delivery_ts",
    "delivered_ts",
)


def check_milestone_order(journeys: DataFrame) -> DataFrame:
    """Journeys delivered before collection or dispatch, leaving a hub before
    arriving, or delivered without a collection or out-for-delivery scan."""
    d = F.col("delivered_ts")
    bad = (
        (d < F.col("collected_ts"))
        | (d < F.col("out_for_delivery_ts"))
        | (F.col("hub_departure_ts") < F.col("hub_arrival_ts"))
        | (d.isNotNull() & (F.col("collected_ts").isNull() | F.col("out_for_delivery_ts").isNull()))
    )
    return journeys.filter(F.coalesce(bad, F.lit(False))).select(*MILESTONE_ORDER_COLUMNS)


def check_lost_parcels(journeys: DataFrame, days: int = 14) -> DataFrame:
    """Open journeys last scanned more than ``days`` before the table's newest scan."""
    ref = journeys.agg(F.max("last_scan_ts").alias("_ref"))
    open_ = journeys.filter(~F.col("is_delivered") & ~F.col("is_returned")).select("parcel_id", "last_scan_ts")
    cutoff = F.col("_ref") - F.expr(f"INTERVAL {int(days)} DAYS")
    return open_.crossJoin(F.broadcast(ref)).filter(F.col("last_scan_ts") < cutoff).select("parcel_id", "last_scan_ts")


RATE_BOUNDS_COLUMNS = (
    "service_performance__sk",
    "parcels_delivered",
    "parcels_on_time",
    "parcels_first_attempt",
    "delivery_attempts",
    "on_time_rate",
    "first_attempt_rate",
    "exception_rate",
)


def check_rate_bounds(mart: DataFrame) -> DataFrame:
    """Mart rows with a rate outside [0, 1] or impossible counts."""
    out_of_range = None
    for r in ("on_time_rate", "first_attempt_rate", "exception_rate"):
        cond = (F.col(r) < 0) | (F.col(r) > 1)
        out_of_range = cond if out_of_range is None else out_of_range | cond
    bad = (
        out_of_range
        | (F.col("parcels_on_time") > F.col("parcels_delivered"))
        | (F.col("parcels_first_attempt") > F.col("parcels_delivered"))
        | (F.col("delivery_attempts") < F.col("parcels_delivered"))
    )
    return mart.filter(F.coalesce(bad, F.lit(False))).select(*RATE_BOUNDS_COLUMNS)


def check_identifier_leak(scan_fact: DataFrame) -> DataFrame:
    """Scans from which a tracking number could be recovered: an event id
    containing the parcel id, or a parcel key equal to its unsalted MD5."""
    base = scan_fact.select("event_id", "parcel_id", "parcel__fk")
    contains = base.filter(F.coalesce(F.col("event_id").contains(F.col("parcel_id")), F.lit(False))).select(
        "event_id", "parcel_id", F.lit("event_id_contains_parcel_id").alias("reason")
    )
    unsalted = base.filter(F.col("parcel__fk") == F.md5(F.col("parcel_id"))).select(
        "event_id", "parcel_id", F.lit("unsalted_parcel_key").alias("reason")
    )
    return contains.unionByName(unsalted)


# -- the whole suite -------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One check: its offending rows, or rows carrying a ``rows`` count when
    ``counted`` (accepted values and relationships report value counts)."""

    name: str
    model: str
    failures: DataFrame
    counted: bool = False


@dataclass(frozen=True)
class ColumnCheck:
    """A declared generic check on one column of one built table."""

    kind: str  # unique | not_null | accepted_values | relationships
    model: str
    column: str
    values: tuple[str, ...] = ()
    parent: str = ""
    parent_key: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union many frames as a balanced tree, so analysis stays n log n."""
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def _count(check: Check) -> DataFrame:
    if check.counted:
        agg = check.failures.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures"))
    else:
        agg = check.failures.agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return agg.select(F.lit(check.name).alias("check"), F.lit(check.model).alias("model"), "failures")


def declared_checks() -> list[ColumnCheck]:
    """The 72 declared column checks of the build."""
    out: list[ColumnCheck] = []

    def key(model: str, col: str) -> None:
        out.append(ColumnCheck("unique", model, col))
        out.append(ColumnCheck("not_null", model, col))

    def nn(model: str, *cols: str) -> None:
        out.extend(ColumnCheck("not_null", model, c) for c in cols)

    def accepted(model: str, col: str, values) -> None:
        out.append(ColumnCheck("accepted_values", model, col, tuple(values)))

    def rel(model: str, col: str, parent: str, pkey: str) -> None:
        out.append(ColumnCheck("relationships", model, col, parent=parent, parent_key=pkey))

    key("stg_scan_events", "event_id")
    nn("stg_scan_events", "parcel_id", "event_ts", "record_ts", "biz_step", "disposition", "location_gln")
    accepted("stg_scan_events", "biz_step", BIZ_STEPS)
    rel("stg_scan_events", "location_gln", "stg_locations", "location_gln")
    key("stg_parcels", "parcel_id")
    nn("stg_parcels", "merchant_id", "service_level", "promised_delivery_ts")
    accepted("stg_parcels", "service_level", SERVICE_LEVELS)
    key("stg_locations", "location_gln")
    nn("stg_locations", "location_type")
    accepted("stg_locations", "location_type", LOCATION_TYPES)
    key("stg_quarantine", "quarantine_key")
    nn("stg_quarantine", "violation")
    accepted("stg_quarantine", "violation", VIOLATIONS)
    key("dim_date", "date__sk")
    key("dim_date", "date_day")
    key("dim_location", "location__sk")
    key("dim_location", "location_gln")
    key("dim_biz_step", "biz_step__sk")
    nn("dim_biz_step", "step_category")
    accepted("dim_biz_step", "step_category", STEP_CATEGORIES)
    key("dim_merchant", "merchant__sk")
    accepted("dim_merchant", "merchant_tier", MERCHANT_TIERS)
    key("dim_parcel", "parcel__sk")
    nn("dim_parcel", "merchant__fk")
    rel("dim_parcel", "merchant__fk", "dim_merchant", "merchant__sk")
    rel("dim_parcel", "destination_location__fk", "dim_location", "location__sk")
    key("fct_parcel_scan", "scan__sk")
    nn("fct_parcel_scan", "parcel__fk", "location__fk", "biz_step__fk", "date__fk", "event_ts", "record_ts")
    rel("fct_parcel_scan", "parcel__fk", "dim_parcel", "parcel__sk")
    rel("fct_parcel_scan", "location__fk", "dim_location", "location__sk")
    rel("fct_parcel_scan", "biz_step__fk", "dim_biz_step", "biz_step__sk")
    rel("fct_parcel_scan", "date__fk", "dim_date", "date__sk")
    key("fct_parcel_journey", "journey__sk")
    nn("fct_parcel_journey", "parcel__fk", "delivery_attempts", "is_on_time", "is_first_attempt_success")
    rel("fct_parcel_journey", "parcel__fk", "dim_parcel", "parcel__sk")
    rel("fct_parcel_journey", "delivered_date__fk", "dim_date", "date__sk")
    key("service_performance_daily", "service_performance__sk")
    nn("service_performance_daily", "destination_location__fk", "delivered_date", "service_level", "parcels_delivered")
    accepted("service_performance_daily", "service_level", SERVICE_LEVELS)
    rel("service_performance_daily", "destination_location__fk", "dim_location", "location__sk")
    return out


def generic_checks(tables: dict[str, DataFrame]) -> list[Check]:
    """The declared column checks as individual offending-row frames."""
    out = []
    for c in declared_checks():
        t = tables[c.model]
        if c.kind == "unique":
            out.append(Check(c.name, c.model, check_unique(t, c.column)))
        elif c.kind == "not_null":
            out.append(Check(c.name, c.model, check_not_null(t, c.column)))
        elif c.kind == "accepted_values":
            out.append(Check(c.name, c.model, check_accepted_values(t, c.model, c.column, c.values), True))
        else:
            parent = tables[c.parent]
            out.append(Check(c.name, c.model, check_relationships(t, c.model, c.column, parent, c.parent_key), True))
    return out


def _row_check_counts(tables: dict[str, DataFrame], specs: Sequence[ColumnCheck]) -> list[DataFrame]:
    """Not-null and accepted-value failures: one fused aggregate per table."""
    by_model: dict[str, list[ColumnCheck]] = {}
    for c in specs:
        if c.kind in ("not_null", "accepted_values"):
            by_model.setdefault(c.model, []).append(c)
    frames = []
    for model, checks in by_model.items():
        aggs = []
        for i, c in enumerate(checks):
            col = F.col(c.column)
            bad = col.isNull() if c.kind == "not_null" else (col.isNotNull() & ~col.isin(*c.values))
            aggs.append(F.count_if(bad).cast("long").alias(f"c{i}"))
        counts = tables[model].agg(*aggs)
        stacked = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(checks))
        frames.append(
            counts.select(F.expr(f"stack({len(checks)}, {stacked}) as (check, failures)")).select(
                "check", F.lit(model).alias("model"), "failures"
            )
        )
    return frames


def quality_report(
    tables: dict[str, DataFrame], singular: Sequence[Check], specs: Sequence[ColumnCheck] | None = None
) -> DataFrame:
    """(check, model, failures, status) for every check, as one plan.

    Row-level checks are fused per table; uniqueness and relationship checks
    each need their own shuffle; singular checks contribute their counts.
    """
    specs = list(declared_checks() if specs is None else specs)
    frames = _row_check_counts(tables, specs)
    for c in specs:
        t = tables[c.model]
        if c.kind == "unique":
            frames.append(_count(Check(c.name, c.model, check_unique(t, c.column))))
        elif c.kind == "relationships":
            rel = check_relationships(t, c.model, c.column, tables[c.parent], c.parent_key)
            frames.append(_count(Check(c.name, c.model, rel, True)))
    frames.extend(_count(c) for c in singular)
    report = union_all(frames)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def singular_checks(tables: dict[str, DataFrame], begin: dt.date, max_rate: float, lost_days: int) -> list[Check]:
    """The nine warehouse invariants."""
    t = tables
    return [
        Check("check_quarantine_rate", "raw_scan_events",
              check_quarantine_rate(t["raw_scan_events"], t["raw_scan_events_quarantine"], max_rate)),
        Check("check_fact_covers_landed", "fct_parcel_scan",
              check_fact_covers_landed(t["raw_scan_events"], t["fct_parcel_scan"], begin)),
        Check("check_raw_covers_history", "raw_scan_events",
              check_raw_covers_history(t["raw_scan_events"], t["fct_parcel_scan"], begin)),
        Check("check_scanned_have_journeys", "fct_parcel_journey",
              check_scanned_have_journeys(t["stg_parcels"], t["fct_parcel_scan"], t["fct_parcel_journey"])),
        Check("check_journey_scan_counts", "fct_parcel_journey",
              check_journey_scan_counts(t["fct_parcel_scan"], t["fct_parcel_journey"], begin)),
        Check("check_milestone_order", "fct_parcel_journey", check_milestone_order(t["fct_parcel_journey"])),
        Check("check_lost_parcels", "fct_parcel_journey",
              check_lost_parcels(t["fct_parcel_journey"], lost_days)),
        Check("check_rate_bounds", "service_performance_daily", check_rate_bounds(t["service_performance_daily"])),
        Check("check_identifier_leak", "fct_parcel_scan", check_identifier_leak(t["fct_parcel_scan"])),
    ]


class QualityCheckFailed(RuntimeError):
    """Raised when a build's checks fail; carries the failing check names."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("quality checks failed: " + ", ".join(self.failed))


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failing checks (the report is small: one row per check)."""
    return [r["check"] for r in report.filter(F.col("status") == "fail").select("check").collect()]


def accepted_value_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every accepted-values violation of the build as one table."""
    specs = [c for c in declared_checks() if c.kind == "accepted_values"]
    return union_all([check_accepted_values(tables[c.model], c.model, c.column, c.values) for c in specs])


def relationship_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every orphan foreign key of the build as one table."""
    specs = [c for c in declared_checks() if c.kind == "relationships"]
    return union_all(
        [check_relationships(tables[c.model], c.model, c.column, tables[c.parent], c.parent_key) for c in specs]
    )


def required_not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared non-null columns holding nulls, one fused aggregate per table."""
    specs = [
        ("stg_scan_events", ("parcel_id", "event_ts", "record_ts", "biz_step", "disposition", "location_gln")),
        ("stg_parcels", ("merchant_id", "service_level", "promised_delivery_ts")),
        ("stg_quarantine", ("violation",)),
        ("fct_parcel_scan", ("parcel__fk", "location__fk", "biz_step__fk", "date__fk", "event_ts", "record_ts")),
        ("fct_parcel_journey", ("parcel__fk", "delivery_attempts", "is_on_time", "is_first_attempt_success")),
        ("service_performance_daily", ("destination_location__fk", "delivered_date", "service_level", "parcels_delivered")),
    ]
    return union_all([null_counts(tables[model], model, cols) for model, cols in specs]).filter(F.col("null_rows") > 0)
