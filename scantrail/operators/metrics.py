"""Delivery metrics and analytical queries over the journey, mart and scans.

Measures are ratios of additive counts, so they can be evaluated at any
grain and rolled up without averaging rates. Every query is a partial +
final aggregate; none needs the rows of one group in one place, so a hot
hub, merchant or day is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scantrail.functions.parsing import utc_date


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def _share(flag: str) -> Column:
    """Share of the group's rows with ``flag`` true; null over no rows."""
    return _ratio(F.count_if(F.col(flag)), F.count(F.lit(1)))


# -- service measures (named aggregates usable at any grain) ----------------
#
# The measures count distinct journeys, so a fan-out join upstream cannot
# inflate them. Four conditional distinct counts would make Spark expand
# every row four times; instead each journey is first collapsed to one row
# per group (a partial + final aggregate on the group and journey key), and
# the measures are plain conditional counts over those rows.

MEASURE_COLUMNS = (
    "journeys",
    "parcels_delivered",
    "parcels_on_time",
    "parcels_first_attempt",
    "on_time_rate",
    "first_attempt_rate",
    "avg_hub_dwell_hours",
)


def per_journey(journeys: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (group, journey): whether any of its rows carried each flag."""
    return (
        journeys.filter(F.col("journey__sk").isNotNull())
        .groupBy(*by, "journey__sk")
        .agg(
            F.bool_or("is_delivered").alias("is_delivered"),
            F.bool_or("is_on_time").alias("is_on_time"),
            F.bool_or("is_first_attempt_success").alias("is_first_attempt_success"),
            F.max("hub_dwell_hours").alias("hub_dwell_hours"),
        )
    )


def service_measures() -> list[Column]:
    """Measures over per-journey rows: counts, rates over deliveries (null
    when nothing was delivered) and mean hub dwell over all journeys."""
    delivered = F.count_if("is_delivered")
    on_time = F.count_if("is_on_time")
    first = F.count_if("is_first_attempt_success")
    return [
        F.count(F.lit(1)).cast("long").alias("journeys"),
        delivered.cast("long").alias("parcels_delivered"),
        on_time.cast("long").alias("parcels_on_time"),
        first.cast("long").alias("parcels_first_attempt"),
        _ratio(on_time, delivered).alias("on_time_rate"),
        _ratio(first, delivered).alias("first_attempt_rate"),
        F.avg("hub_dwell_hours").alias("avg_hub_dwell_hours"),
    ]


def service_metrics(journeys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The delivery measures at any grain (``by`` may be empty)."""
    return per_journey(journeys, by).groupBy(*by).agg(*service_measures())


def service_metrics_by_merchant(journeys: DataFrame, merchants: DataFrame) -> DataFrame:
    """Measures per merchant key, named from the merchant dimension."""
    measures = service_metrics(journeys, ["merchant__fk"])
    names = merchants.select(F.col("merchant__sk").alias("merchant__fk"), "merchant_id", "merchant_name")
    return measures.join(names, "merchant__fk", "left").select(
        "merchant__fk", "merchant_id", "merchant_name", *MEASURE_COLUMNS
    )


PERIOD_GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(grain: str, day: Column) -> Column:
    """First day of the period holding ``day``; weeks start on Monday."""
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, F.weekday(day))
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}")


def service_metrics_by_period(journeys: DataFrame, grains: Sequence[str] = PERIOD_GRAINS) -> DataFrame:
    """Measures by delivery day, week, month, quarter and year in one result.

    A journey belongs to exactly one delivery day (or to none while
    undelivered), so once journeys are collapsed to one row each, every
    measure is additive over days. The journey table is aggregated once to
    one row per day; the coarser grains roll up that small day table, and
    the journey rows are never expanded per grain. Undelivered journeys form
    the row with a null period start in each grain.
    """
    daily = (
        per_journey(journeys, ["delivered_date"])
        .groupBy("delivered_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("journeys"),
            F.count_if("is_delivered").cast("long").alias("parcels_delivered"),
            F.count_if("is_on_time").cast("long").alias("parcels_on_time"),
            F.count_if("is_first_attempt_success").cast("long").alias("parcels_first_attempt"),
            F.sum("hub_dwell_hours").alias("dwell_sum"),
            F.count("hub_dwell_hours").cast("long").alias("dwell_n"),
        )
    )
    frames = []
    for g in grains:
        frames.append(
            daily.groupBy(period_start(g, F.col("delivered_date")).alias("period_start"))
            .agg(
                F.sum("journeys").cast("long").alias("journeys"),
                F.sum("parcels_delivered").cast("long").alias("parcels_delivered"),
                F.sum("parcels_on_time").cast("long").alias("parcels_on_time"),
                F.sum("parcels_first_attempt").cast("long").alias("parcels_first_attempt"),
                F.sum("dwell_sum").alias("dwell_sum"),
                F.sum("dwell_n").alias("dwell_n"),
            )
            .withColumn("grain", F.lit(g))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "grain",
        "period_start",
        "journeys",
        "parcels_delivered",
        "parcels_on_time",
        "parcels_first_attempt",
        _ratio(F.col("parcels_on_time"), F.col("parcels_delivered")).alias("on_time_rate"),
        _ratio(F.col("parcels_first_attempt"), F.col("parcels_delivered")).alias("first_attempt_rate"),
        F.try_divide(F.col("dwell_sum"), F.col("dwell_n").cast("double")).alias("avg_hub_dwell_hours"),
    )


# -- notebook reports ---------------------------------------------------------


def delivery_kpis(journeys: DataFrame) -> DataFrame:
    """One row over delivered parcels: count, three rates and the exact
    median hub dwell.

    The median is Spark's exact ``percentile``, whose buffer is a
    value -> count map merged map-side; dwell is whole seconds, so the map
    stays as small as the number of distinct dwell times.
    """
    delivered = journeys.filter(F.col("is_delivered"))
    return delivered.agg(
        F.count(F.lit(1)).cast("long").alias("parcels"),
        _share("is_on_time").alias("on_time_rate"),
        _share("is_first_attempt_success").alias("first_attempt_rate"),
        _share("has_exception").alias("exception_rate"),
        F.percentile(F.col("hub_dwell_hours"), F.lit(0.5)).alias("median_hub_dwell_hours"),
    )


def on_time_by_service(journeys: DataFrame) -> DataFrame:
    """On-time rate of delivered parcels per service level, as stored."""
    return (
        journeys.filter(F.col("is_delivered"))
        .groupBy("service_level")
        .agg(_share("is_on_time").alias("on_time_rate"))
        .orderBy(F.col("service_level").asc_nulls_first())
    )


def daily_on_time_trend(mart: DataFrame, min_parcels: int = 20) -> DataFrame:
    """Daily on-time rate rolled up from the mart as a ratio of sums."""
    daily = mart.groupBy("delivered_date").agg(
        F.sum("parcels_delivered").cast("long").alias("parcels_delivered"),
        F.sum("parcels_on_time").cast("long").alias("parcels_on_time"),
    )
    return (
        daily.filter(F.col("parcels_delivered") >= F.lit(min_parcels))
        .select(
            "delivered_date",
            "parcels_delivered",
            "parcels_on_time",
            _ratio(F.col("parcels_on_time"), F.col("parcels_delivered")).alias("on_time_rate"),
        )
        .orderBy("delivered_date")
    )


def hub_dwell_effect(journeys: DataFrame, service_level: str = "express", hours: float = 8.0) -> DataFrame:
    """On-time rate of delivered parcels of one service level, split by
    whether their hub dwell exceeded ``hours`` (exactly ``hours`` is short)."""
    scope = journeys.filter(
        F.col("is_delivered") & (F.col("service_level") == service_level) & F.col("hub_dwell_hours").isNotNull()
    )
    return (
        scope.groupBy((F.col("hub_dwell_hours") > F.lit(hours)).alias("long_dwell"))
        .agg(F.count(F.lit(1)).cast("long").alias("parcels"), _share("is_on_time").alias("on_time_rate"))
        .orderBy("long_dwell")
    )


def quarantine_share(scan_fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Modelled scans, quarantined rows and the quarantined share of both.

    Two global counts joined as one-row frames.
    """
    modelled = scan_fact.agg(F.count(F.lit(1)).cast("long").alias("modelled_scans"))
    quarantined = quarantine.agg(F.count(F.lit(1)).cast("long").alias("quarantined"))
    both = modelled.crossJoin(quarantined)
    return both.select(
        "modelled_scans",
        "quarantined",
        _ratio(F.col("quarantined"), F.col("modelled_scans") + F.col("quarantined")).alias("quarantine_share"),
    )


# -- operational analytics ---------------------------------------------------


def lane_performance(journeys: DataFrame, parcels: DataFrame) -> DataFrame:
    """Delivered parcels per (origin depot, destination depot) lane."""
    lanes = parcels.select("parcel_id", "origin_gln", "destination_gln")
    delivered = journeys.filter(F.col("is_delivered")).select("parcel_id", "is_on_time", "total_transit_hours")
    return (
        delivered.join(lanes, "parcel_id", "inner")
        .groupBy("origin_gln", "destination_gln")
        .agg(
            F.count(F.lit(1)).cast("long").alias("parcels_delivered"),
            F.count_if("is_on_time").cast("long").alias("parcels_on_time"),
            F.avg("total_transit_hours").alias("avg_transit_hours"),
        )
        .select(
            "origin_gln",
            "destination_gln",
            "parcels_delivered",
            "parcels_on_time",
            _ratio(F.col("parcels_on_time"), F.col("parcels_delivered")).alias("on_time_rate"),
            "avg_transit_hours",
        )
    )


def hub_dwell_by_hub(journeys_with_hub: DataFrame, locations: DataFrame, long_hours: float = 8.0) -> DataFrame:
    """Dwell statistics per hub, the hub being where ``hub_arrival_ts`` was set."""
    scope = journeys_with_hub.filter(F.col("hub_dwell_hours").isNotNull())
    stats = scope.groupBy(F.col("hub_gln")).agg(
        F.count(F.lit(1)).cast("long").alias("parcels"),
        F.avg("hub_dwell_hours").alias("avg_hub_dwell_hours"),
        F.max("hub_dwell_hours").alias("max_hub_dwell_hours"),
        _ratio(F.count_if(F.col("hub_dwell_hours") > F.lit(long_hours)), F.count(F.lit(1))).alias("long_dwell_share"),
    )
    names = locations.select(F.col("location_gln").alias("hub_gln"), F.col("location_name").alias("hub_name"))
    return stats.join(names, "hub_gln", "left").select(
        "hub_gln", "hub_name", "parcels", "avg_hub_dwell_hours", "max_hub_dwell_hours", "long_dwell_share"
    )


def approx_dwell_percentiles(journeys_with_hub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 hub dwell per hub and service level.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group), merged map-side. ``delivery_kpis`` has the
    exact median.
    """
    scope = journeys_with_hub.filter(F.col("is_delivered") & F.col("hub_dwell_hours").isNotNull())
    pct = F.percentile_approx("hub_dwell_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        scope.groupBy("hub_gln", "service_level")
        .agg(F.count(F.lit(1)).cast("long").alias("parcels"), pct.alias("_p"))
        .select(
            "hub_gln",
            "service_level",
            "parcels",
            F.col("_p")[0].alias("p50_hours"),
            F.col("_p")[1].alias("p90_hours"),
            F.col("_p")[2].alias("p99_hours"),
        )
    )


def capture_lag_by_location(scan_rows: DataFrame) -> DataFrame:
    """Capture lag per location and event day over every fact row.

    ``scan_rows`` are fact rows that still carry ``location_gln`` (the fact
    is a per-row projection of staged scans, so no join is needed); a scan at
    an unknown GLN keeps its row.
    """
    return scan_rows.groupBy("location_gln", "event_date").agg(
        F.count(F.lit(1)).cast("long").alias("scans"),
        F.avg("capture_lag_hours").alias("avg_capture_lag_hours"),
        F.max("capture_lag_hours").alias("max_capture_lag_hours"),
        F.count_if(F.col("capture_lag_hours") > F.lit(6.0)).cast("long").alias("scans_over_6h"),
    )


LATENESS_BANDS = (("under_1h", 3600), ("1h_to_24h", 86_400), ("1d_to_7d", 7 * 86_400))


def late_arrival_profile(raw_scans: DataFrame) -> DataFrame:
    """Raw scans per event day and lateness band (landing time minus event time)."""
    secs = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("event_time"))
    band = None
    for name, limit in LATENESS_BANDS:
        cond = secs < F.lit(limit * 1_000_000)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.lit("over_7d"))
    return raw_scans.groupBy(utc_date("event_time").alias("event_date"), band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("scans")
    )


def location_daily_throughput(scans: DataFrame, begin) -> DataFrame:
    """Scans and distinct parcels per location, event day and step.

    The distinct count is planned as a two-level aggregate (first on the
    group plus ``parcel_id``), so the hub carrying a tenth of all rows is
    spread over the shuffle by parcel.
    """
    return (
        scans.filter(F.col("event_date") >= F.lit(begin))
        .groupBy("location_gln", "event_date", "biz_step")
        .agg(
            F.count(F.lit(1)).cast("long").alias("scans"),
            F.count_distinct("parcel_id").cast("long").alias("parcels"),
        )
    )


def approx_daily_active_parcels(scan_rows: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct parcels per location and day, beside the exact scan
    count. The sketches are merged map-side and nearly exact for small groups."""
    return scan_rows.groupBy("location_gln", "event_date").agg(
        F.count(F.lit(1)).cast("long").alias("scans"),
        F.hll_sketch_estimate(F.hll_sketch_agg("parcel_id", lg_registers)).cast("double").alias("approx_parcels"),
    )


def open_parcel_backlog(journeys: DataFrame, scans: DataFrame, begin) -> DataFrame:
    """Open parcels counted by the location and step of their last scan.

    The last scan is found with a partial ``max_by`` per parcel (latest
    event time, then greatest event id), not a window.
    """
    open_ids = journeys.filter(~F.col("is_delivered") & ~F.col("is_returned")).select("parcel_id")
    recent = scans.filter(F.col("event_date") >= F.lit(begin)).select(
        "parcel_id", "event_id", "event_ts", "location_gln", "biz_step"
    )
    last = (
        recent.join(open_ids, "parcel_id", "left_semi")
        .groupBy("parcel_id")
        .agg(
            F.max_by(
                F.struct("location_gln", "biz_step", "event_ts"), F.struct("event_ts", "event_id")
            ).alias("s")
        )
    )
    return last.groupBy(F.col("s.location_gln").alias("location_gln"), F.col("s.biz_step").alias("biz_step")).agg(
        F.count(F.lit(1)).cast("long").alias("parcels"), F.min("s.event_ts").alias("oldest_last_scan_ts")
    )


def merchant_attribute_versions(parcel_feed: DataFrame) -> DataFrame:
    """Type 2 view of merchant segment and tier over every snapshot row."""
    return parcel_feed.groupBy("merchant_id", "merchant_segment", "merchant_tier").agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("records"),
    )


def quarantine_violation_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantine rows per landing day and violation."""
    return quarantine.groupBy(utc_date("landed_at").alias("landed_date"), "violation").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def delivery_attempt_distribution(journeys: DataFrame) -> DataFrame:
    """Journeys per service level and number of delivery attempts, with outcomes."""
    return journeys.groupBy("service_level", "delivery_attempts").agg(
        F.count(F.lit(1)).cast("long").alias("journeys"),
        F.count_if("is_delivered").cast("long").alias("delivered"),
        F.count_if("is_returned").cast("long").alias("returned"),
    )


def promise_change_impact(journeys: DataFrame, first_promises: DataFrame) -> DataFrame:
    """Delivered parcels whose on-time outcome differs between their first
    and current promise. ``first_promises``: parcel_id, first_promised_ts."""
    delivered = journeys.filter(F.col("is_delivered")).select(
        "parcel_id", "promised_delivery_ts", "delivered_ts", "is_on_time"
    )
    joined = delivered.join(first_promises, "parcel_id", "inner")
    on_time_first = F.coalesce(F.col("delivered_ts") <= F.col("first_promised_ts"), F.lit(False))
    return joined.select(
        "parcel_id",
        "first_promised_ts",
        F.col("promised_delivery_ts").alias("current_promised_ts"),
        "delivered_ts",
        on_time_first.alias("on_time_first"),
        F.col("is_on_time").alias("on_time_current"),
    ).filter(F.col("on_time_first") != F.col("on_time_current"))


def scan_volume_anomalies(
    scan_rows: DataFrame,
    window_days: int = 28,
    z_threshold: float = 3.0,
    min_history_days: int = 7,
    busy_mean: float = 5.0,
) -> DataFrame:
    """Flag location-days whose scan count is far from the location's norm.

    Daily counts are compared with the mean and sample standard deviation of the
    same location's previous ``window_days`` days. Days without scans count as
    zero, up to ``window_days`` after the last one with scans and to the newest
    day of all locations. With ``min_history_days`` days of history, a day is an
    anomaly if it lies more than ``z_threshold`` deviations from the mean (a
    deviation under one scan is taken as one), or if it has no scans although the
    mean is at least ``busy_mean`` (independent scans would leave fewer than one such
    day in a hundred silent).
    """
    daily = scan_rows.groupBy("location_gln", "event_date").agg(F.count(F.lit(1)).cast("long").alias("scans"))
    newest = F.broadcast(daily.agg(F.max("event_date").alias("newest")))
    by_day = Window.partitionBy("location_gln").orderBy("event_date")
    last_silent = F.least(
        F.date_sub(F.lead("event_date").over(by_day), 1), F.date_add("event_date", window_days), F.col("newest")
    )
    days = daily.crossJoin(newest).withColumn("last_silent", last_silent)
    silent = days.where("last_silent > event_date").select(
        "location_gln",
        F.explode(F.sequence(F.date_add("event_date", 1), F.col("last_silent"))).alias("event_date"),
        F.lit(0).cast("long").alias("scans"),
    )
    day_num = F.unix_date(F.col("event_date")).cast("long")
    w = Window.partitionBy("location_gln").orderBy(day_num).rangeBetween(-window_days, -1)
    scored = daily.unionByName(silent).select(
        "location_gln",
        "event_date",
        "scans",
        F.avg("scans").over(w).alias("baseline_mean"),
        F.stddev_samp("scans").over(w).alias("baseline_stddev"),
        F.count("scans").over(w).cast("long").alias("baseline_days"),
    )
    z = (F.col("scans") - F.col("baseline_mean")) / F.greatest(F.col("baseline_stddev"), F.lit(1.0))
    outage = (F.col("scans") == 0) & (F.col("baseline_mean") >= busy_mean)
    flagged = (F.col("baseline_days") >= min_history_days) & ((F.abs(z) > z_threshold) | outage)
    return scored.select(
        "location_gln",
        "event_date",
        "scans",
        "baseline_mean",
        "baseline_stddev",
        "baseline_days",
        z.alias("z_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )


def parcel_status_lookup(
    journeys: DataFrame, scans: DataFrame, steps: DataFrame, locations: DataFrame, begin
) -> DataFrame:
    """Each journey's status, promise, and last scan with its step and location.

    The last scan has the latest event time, then the greatest event id; one that
    lands late but happened earlier changes nothing. Steps and locations without a
    master record keep their codes and have no label or name.
    """
    last = (
        scans.filter(F.col("event_date") >= F.lit(begin))
        .groupBy("parcel_id")
        .agg(
            F.max_by(
                F.struct("event_ts", "biz_step", "disposition", "location_gln"), F.struct("event_ts", "event_id")
            ).alias("s")
        )
        .select("parcel_id", "s.*")
    )
    status = F.when(F.col("is_returned"), "returned").when(F.col("is_delivered"), "delivered").otherwise("open")
    names = locations.select("location_gln", F.col("location_name").alias("last_location_name"))
    labels = steps.select("biz_step", "disposition", F.col("step_label").alias("last_step_label"))
    return (
        journeys.select("parcel_id", status.alias("status"), "promised_delivery_ts")
        .join(last, "parcel_id", "left")
        .join(labels, ["biz_step", "disposition"], "left")
        .join(names, "location_gln", "left")
        .select(
            "parcel_id",
            "status",
            "promised_delivery_ts",
            F.col("event_ts").alias("last_scan_ts"),
            F.col("biz_step").alias("last_step"),
            "last_step_label",
            F.col("location_gln").alias("last_location_gln"),
            "last_location_name",
        )
    )


def depot_daily_workload(scans: DataFrame, parcels: DataFrame, locations: DataFrame, begin) -> DataFrame:
    """Scans, parcels out for delivery and failed attempts per destination depot and day.

    Only scans at their own parcel's destination count. A parcel that goes out
    twice on one day counts once. Counts are first taken per parcel, so a busy
    depot is spread over the shuffle.
    """
    failed = (F.col("biz_step") == "holding") & (F.col("disposition") == "non_sellable_other")
    per_parcel = (
        scans.filter(F.col("event_date") >= F.lit(begin))
        .join(parcels.select("parcel_id", "destination_gln"), "parcel_id")
        .where("location_gln = destination_gln")
        .groupBy("parcel_id", "destination_gln", "event_date")
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.count_if(F.col("biz_step") == "shipping").alias("shipped"),
            F.count_if(failed).alias("failed"),
        )
    )
    names = locations.select(F.col("location_gln").alias("destination_gln"), F.col("location_name").alias("depot_name"))
    return (
        per_parcel.groupBy("destination_gln", "event_date")
        .agg(
            F.sum("scans").alias("scans"),
            F.count_if(F.col("shipped") > 0).alias("parcels_out_for_delivery"),
            F.sum("failed").alias("failed_attempts"),
        )
        .join(names, "destination_gln", "left")
        .select("destination_gln", "event_date", "depot_name", "scans", "parcels_out_for_delivery", "failed_attempts")
    )


def step_transition_times(scans: DataFrame) -> DataFrame:
    """How often and how fast parcels go from each step to the next.

    ``scans`` are those of the milestones. A parcel's scans are ordered by event time,
    then the step's place in the lifecycle, then event id, so the order of landing
    does not matter. Means and medians are taken over whole seconds.
    """
    in_order = Window.partitionBy("parcel_id").orderBy("event_ts", "step_sequence", "event_id")
    seconds = F.unix_seconds("event_ts")
    moves = scans.select(
        "parcel_id",
        F.lag("biz_step").over(in_order).alias("from_step"),
        F.lag("disposition").over(in_order).alias("from_disposition"),
        F.col("biz_step").alias("to_step"),
        F.col("disposition").alias("to_disposition"),
        (seconds - F.lag(seconds).over(in_order)).alias("seconds"),
    ).where("seconds is not null")
    steps = ["from_step", "from_disposition", "to_step", "to_disposition"]
    return moves.groupBy(*steps).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("parcel_id").alias("parcels"),
        (F.sum("seconds") / (F.count(F.lit(1)) * 3600.0)).alias("avg_hours"),
        (F.median("seconds") / 3600.0).alias("median_hours"),
    )


def scorecard_restatements(before: DataFrame, after: DataFrame, locations: DataFrame, published_before) -> DataFrame:
    """Groups of the daily scorecard whose deliveries or on-time deliveries differ
    between the published version ``before`` and the current one ``after``.

    Only delivery days before ``published_before`` are compared. A group that one version
    lacks counts as 0 there. Depots bear their current names from ``locations``.
    """
    keys = ["delivered_date", "destination_location__fk", "service_level"]
    counts = ["parcels_delivered", "parcels_on_time"]

    def version(mart: DataFrame, name: str) -> DataFrame:
        days = mart.where(F.col("delivered_date") < F.lit(published_before))
        return days.select(*keys, *[F.col(c).alias(f"{c}_{name}") for c in counts])

    both = version(before, "before").join(version(after, "after"), keys, "full_outer")
    both = both.fillna(0, [f"{c}_{name}" for c in counts for name in ("before", "after")])
    changed = both.where(" or ".join(f"{c}_before != {c}_after" for c in counts))
    names = locations.select(F.col("location__sk").alias(keys[1]), F.col("location_name").alias("destination_location_name"))
    return changed.join(names, keys[1], "left").select(
        *keys, "destination_location_name", *[f"{c}_{name}" for c in counts for name in ("before", "after")]
    )


def hub_hourly_load(scans: DataFrame, locations: DataFrame, lost_after_hours: int = 14 * 24, long_hours: int = 8) -> DataFrame:
    """Parcels that wait in each sorting hub at every full hour, and those that wait there for long.

    ``scans`` are those of the milestones. A parcel waits where its last scan was, unless it
    left or its journey ended there, and counts as lost after ``lost_after_hours`` of silence.
    Each stay adds to the count at its first full hour and takes away at its end, so only
    changes are grouped, and each hub's running sum covers its hours, not its parcels.
    """
    hour = 3_600_000_000  # microseconds
    in_order = Window.partitionBy("parcel_id").orderBy("event_ts", "step_sequence", "event_id")
    newest = scans.agg(F.unix_micros(F.max("event_ts"))).scalar()
    stays = (
        scans.withColumns({"at": F.unix_micros("event_ts"), "next_at": F.unix_micros(F.lead("event_ts").over(in_order))})
        .where("is_hub and biz_step != 'departing' and is_terminal is not true")
        .withColumn("newest", newest)
        .selectExpr(
            "location_gln as hub_gln",
            f"(at + {hour - 1}) div {hour} as first",
            f"(at + {long_hours * hour}) div {hour} + 1 as long",
            # The first hour after the stay; there is none for a parcel without a next scan.
            f"least((next_at + {hour - 1}) div {hour}, (at + {lost_after_hours * hour}) div {hour} + 1,"
            f" newest div {hour} + 1) as end",
        )
        .where("first < end")
    )
    changes = stays.selectExpr(
        "hub_gln", "stack(3, first, 1, 0, least(long, end), 0, 1, end, -1, -1) as (hour, waits, long)"
    )
    by_hour = Window.partitionBy("hub_gln").orderBy("hour")
    counted = (
        changes.groupBy("hub_gln", "hour")
        .agg(F.sum("waits").alias("waits"), F.sum("long").alias("long"))
        .select(
            "hub_gln",
            "hour",
            F.lead("hour").over(by_hour).alias("next_hour"),
            F.sum("waits").over(by_hour).alias("parcels_waiting"),
            F.sum("long").over(by_hour).alias("waiting_over_8h"),
        )
        .where("parcels_waiting > 0")
        .withColumn("hour", F.explode(F.sequence("hour", F.col("next_hour") - 1)))
    )
    names = locations.select(F.col("location_gln").alias("hub_gln"), F.col("location_name").alias("hub_name"))
    return counted.join(names, "hub_gln", "left").select(
        "hub_gln", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_ts"), "hub_name", "parcels_waiting", "waiting_over_8h"
    )


def overstated_delivery_attempts(scans: DataFrame, journeys: DataFrame) -> DataFrame:
    """Journeys that count an attempt or exception more than once, since one scan was
    recorded under several event ids.

    ``scans`` are those of the milestones. Scans that agree in parcel, step, disposition,
    place and time are one physical scan.
    """
    physical = ["parcel_id", "biz_step", "disposition", "step_category", "location_gln", "event_ts"]
    true_counts = (
        scans.where("biz_step = 'shipping' or step_category = 'exception'")
        .groupBy(*physical)
        .agg(F.count(F.lit(1)).alias("records"))
        .groupBy("parcel_id")
        .agg(
            F.count_if(F.col("biz_step") == "shipping").alias("true_attempts"),
            F.count_if(F.col("step_category") == "exception").alias("true_exceptions"),
            F.max("records").alias("records"),
        )
        .where("records > 1")
    )
    return journeys.join(true_counts, "parcel_id").select(
        "parcel_id",
        "delivery_attempts",
        "true_attempts",
        "exception_events",
        "true_exceptions",
        "is_first_attempt_success",
        (F.col("is_delivered") & (F.col("true_attempts") == 1)).alias("true_first_attempt_success"),
    )
