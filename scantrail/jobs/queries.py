"""Read-only jobs over the landed tables.

Each function plans its result from the five landed tables with the default
build configuration (history floor 2026-06-01, key salt 's', calendar up to
a year past 2026-09-01). Nothing is written; Catalyst sees the whole chain
from the Parquet scans to the result and prunes what the result does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, facts, flatten, forecasts, governance, lateness, metrics, quality
from scantrail.plans.model import Model, Sources
from scantrail.plans.store import use_shared_checkpoints
from scantrail.sources import pages

DEFAULT = BuildConfig()
PUBLISHED_BEFORE = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
FORECAST_DAYS = dt.date(2026, 7, 15), dt.date(2026, 8, 20)
FRESHNESS_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def model(spark: SparkSession, sf_dir: str, cfg: BuildConfig = DEFAULT) -> Model:
    """The lazy warehouse over the landed tables in ``sf_dir``."""
    return Model.from_sources(Sources(spark, sf_dir), cfg)


def _feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Sources(spark, sf_dir).scan_feed


# -- feed and contract ----------------------------------------------------------


def unwrap_feed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed page documents unwrapped into one row per record."""
    return pages.unwrap_feed_pages(Sources(spark, sf_dir).feed_pages)


def flatten_scan_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed record mapped to flat raw columns."""
    return flatten.flatten_scan_records(_feed(spark, sf_dir))


def passthrough_unknown_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed record's unmapped payload keys as a string map."""
    return flatten.passthrough_unknown_fields(_feed(spark, sf_dir))


def classify_contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed record with the first required field it lacks."""
    return contract.classify_contract_violations(_feed(spark, sf_dir))


# -- master data and staging ----------------------------------------------------------


def load_step_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The step vocabulary with declared types, one row per (step, disposition) pair."""
    return model(spark, sf_dir).steps


def stage_scan_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw scans in the closed staging shape: typed times and the UTC event date."""
    return model(spark, sf_dir).stg_scans


def stage_parcels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current parcel master (latest snapshot per parcel) with a typed promise time."""
    return model(spark, sf_dir).stg_parcels


def stage_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current location master (latest snapshot per GLN) in the staging shape."""
    return model(spark, sf_dir).stg_locations


def stage_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quarantine table: key, event id, typed event time, violation, payload."""
    return model(spark, sf_dir).stg_quarantine


# -- dimensions, facts, mart ---------------------------------------------------------


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location dimension keyed on GLN, with a hub flag."""
    return model(spark, sf_dir).dim_location


def dim_biz_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step dimension keyed on the (business step, disposition) pair."""
    return model(spark, sf_dir).dim_biz_step


def dim_merchant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 1 merchants: attributes of each merchant's parcel with the latest promise."""
    return model(spark, sf_dir).dim_merchant


def dim_parcel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parcel dimension with hashed merchant and route keys and a weight band."""
    return model(spark, sf_dir).dim_parcel


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar from the history floor to a year past the run date."""
    return model(spark, sf_dir).dim_date


def fct_parcel_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan transaction fact: one row per staged scan since the history floor."""
    return model(spark, sf_dir).scan_fact


def parcel_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each parcel's milestone times and counts from its surviving scans."""
    return model(spark, sf_dir).milestones


def fct_parcel_journey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journey snapshot: one row per known, scanned parcel with durations and outcomes."""
    return model(spark, sf_dir).journey


def service_performance_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily scorecard of delivered parcels by delivery day, destination depot and service level."""
    return model(spark, sf_dir).mart


# -- metrics and analytics -----------------------------------------------------------


def service_metrics_by_merchant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered, on-time and first-attempt counts and rates, and mean hub dwell, per merchant."""
    m = model(spark, sf_dir)
    return metrics.service_metrics_by_merchant(m.journey, m.dim_merchant)


def service_metrics_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same measures by delivery day, week, month, quarter and year."""
    return metrics.service_metrics_by_period(model(spark, sf_dir).journey)


def delivery_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline KPIs over delivered parcels, with the exact median hub dwell."""
    return metrics.delivery_kpis(model(spark, sf_dir).journey)


def on_time_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On-time rate of delivered parcels per service level, in level order."""
    return metrics.on_time_by_service(model(spark, sf_dir).journey)


def daily_on_time_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily on-time rate as a ratio of the scorecard's sums, for days with enough deliveries."""
    return metrics.daily_on_time_trend(model(spark, sf_dir).mart, DEFAULT.trend_min_parcels)


def hub_dwell_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On-time rate of delivered express parcels with long versus short hub dwell."""
    return metrics.hub_dwell_effect(model(spark, sf_dir).journey, "express", DEFAULT.long_dwell_hours)


def quarantine_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Modelled scans, quarantined records, and the quarantined share of both."""
    m = model(spark, sf_dir)
    return metrics.quarantine_share(m.scan_fact, m.quarantine)


def lane_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivery performance per (origin depot, destination depot) lane."""
    m = model(spark, sf_dir)
    return metrics.lane_performance(m.journey, m.dim_parcel)


def hub_dwell_by_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hub dwell statistics per sorting hub, to find hubs that hold parcels too long."""
    m = model(spark, sf_dir)
    return metrics.hub_dwell_by_hub(m.journey_with_hub, m.dim_location, DEFAULT.long_dwell_hours)


def approx_dwell_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 hub dwell per hub and service level."""
    return metrics.approx_dwell_percentiles(model(spark, sf_dir).journey_with_hub)


def capture_lag_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each location's scans take to reach the service, per event day."""
    return metrics.capture_lag_by_location(model(spark, sf_dir).scan_fact_wide)


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw scans per event day and band of landing delay."""
    return metrics.late_arrival_profile(model(spark, sf_dir).raw_scans)


def location_daily_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scans and distinct parcels per location, event day and step."""
    return metrics.location_daily_throughput(model(spark, sf_dir).stg_scans, DEFAULT.history_floor)


def approx_daily_active_parcels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct parcels scanned per location and day."""
    return metrics.approx_daily_active_parcels(model(spark, sf_dir).scan_fact_wide)


def open_parcel_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open parcels counted by the location and step of their last scan."""
    m = model(spark, sf_dir)
    return metrics.open_parcel_backlog(m.journey, m.stg_scans, DEFAULT.history_floor)


def parcel_status_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What customer service sees of each parcel: status, promise, last step and location."""
    m = model(spark, sf_dir)
    return metrics.parcel_status_lookup(m.journey, m.stg_scans, m.steps, m.dim_location, DEFAULT.history_floor)


def depot_daily_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each destination depot's scans, deliveries started and failed attempts per day, to plan capacity."""
    m = model(spark, sf_dir)
    return metrics.depot_daily_workload(m.stg_scans, m.dim_parcel, m.dim_location, DEFAULT.history_floor)


def merchant_attribute_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of each merchant's segment and tier, with when each was seen."""
    return metrics.merchant_attribute_versions(Sources(spark, sf_dir).parcel_feed)


def scan_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location-days whose scan count is far from the location's recent norm."""
    return metrics.scan_volume_anomalies(model(spark, sf_dir).scan_fact_wide)


def quarantine_violation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined records per landing day and violation, for triage."""
    return metrics.quarantine_violation_summary(model(spark, sf_dir).quarantine)


def delivery_attempt_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys per service level and number of delivery attempts, with outcomes."""
    return metrics.delivery_attempt_distribution(model(spark, sf_dir).journey)


def promise_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered parcels whose on-time outcome changed with a corrected promise."""
    src = Sources(spark, sf_dir)
    m = Model.from_sources(src, DEFAULT)
    first = (
        src.parcel_feed.select(
            "parcel_id", "snapshot_at", F.try_to_timestamp("promised_delivery_at", F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")).alias("p")
        )
        .groupBy("parcel_id")
        .agg(F.min_by("p", F.struct("snapshot_at", "p")).alias("first_promised_ts"))
    )
    return metrics.promise_change_impact(m.journey, first)


# -- checks --------------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed event ids that occur more than once."""
    return quality.check_unique(_feed(spark, sf_dir), "event_id")


def check_required_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declared non-null columns of the built tables that hold nulls, with counts."""
    return quality.required_not_null_report(model(spark, sf_dir).materialized().tables())


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values outside each column's accepted list, with counts."""
    return quality.accepted_value_report(model(spark, sf_dir).materialized().tables())


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-null foreign keys with no parent row, with counts."""
    return quality.relationship_report(model(spark, sf_dir).materialized().tables())


def check_quarantine_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest load's counts when it quarantined more than the allowed share."""
    m = model(spark, sf_dir)
    return quality.check_quarantine_rate(m.raw_scans, m.quarantine, DEFAULT.max_quarantine_rate)


def check_raw_covers_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row when raw scans miss an event day between the floor and the fact's last day."""
    m = model(spark, sf_dir)
    return quality.check_raw_covers_history(m.raw_scans, m.scan_fact, DEFAULT.history_floor)


def check_scanned_have_journeys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known parcels that have scans but no journey."""
    m = model(spark, sf_dir)
    return quality.check_scanned_have_journeys(m.stg_parcels, m.scan_fact, m.journey)


def check_journey_scan_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parcels whose journey scan count differs from the scan fact."""
    m = model(spark, sf_dir)
    return quality.check_journey_scan_counts(m.scan_fact, m.journey, DEFAULT.history_floor)


def check_milestone_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys whose milestones are out of order or delivered without collection or dispatch."""
    return quality.check_milestone_order(model(spark, sf_dir).journey)


def check_lost_parcels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open parcels silent for more than 14 days before the table's newest scan."""
    return quality.check_lost_parcels(model(spark, sf_dir).journey, DEFAULT.lost_parcel_days)


def check_rate_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scorecard rows with impossible rates or counts."""
    return quality.check_rate_bounds(model(spark, sf_dir).mart)


def check_identifier_leak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan fact rows from which a tracking number could be recovered."""
    return quality.check_identifier_leak(model(spark, sf_dir).scan_fact)


def run_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 81 checks of the build as one (check, model, failures, status) report.

    Every check reads one of fourteen layers, so each layer is written once
    to the shared checkpoint folder (``checkpoint()``) and the report's
    branches read those copies instead of deriving the layer from the landed
    feed again; the cut lineage also keeps the report's plan small.
    """
    tables = model(spark, sf_dir).materialized().tables()
    singular = quality.singular_checks(tables, DEFAULT.history_floor, DEFAULT.max_quarantine_rate, DEFAULT.lost_parcel_days)
    return quality.quality_report(tables, singular)


def gate_on_freshness(spark: SparkSession, sf_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness of the newest accepted scan at ``as_of`` (pass, warn or error)."""
    return quality.check_source_freshness(
        model(spark, sf_dir).raw_scans, as_of, DEFAULT.freshness_warn_hours, DEFAULT.freshness_error_hours
    )


# -- governance -----------------------------------------------------------------------


def mask_journey_for_analysts(spark: SparkSession, sf_dir: str, role: str = "analyst") -> DataFrame:
    """The journey as ``role`` reads it: the tracking number hidden for analysts."""
    return governance.mask_table(model(spark, sf_dir).journey, "fct_parcel_journey", role)



def serve_analyst_tables(spark: SparkSession, sf_dir: str, role: str = "analyst") -> DataFrame:
    """What each column of the served tables shows to ``role``."""
    m = model(spark, sf_dir).materialized()
    return governance.profile_served({**m.tables(), "parcel_milestones": m.milestones}, role)


# -- comparisons and forecasts --------------------------------------------------------


def step_transition_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often and how fast parcels go from each step to the next."""
    m = model(spark, sf_dir)
    return metrics.step_transition_times(
        facts.milestone_scans(m.scan_fact, m.dim_biz_step, m.dim_location, DEFAULT.history_floor)
    )


def hub_hourly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parcels waiting in each sorting hub at every full hour."""
    m = model(spark, sf_dir)
    scans = facts.milestone_scans(m.scan_fact, m.dim_biz_step, m.dim_location, DEFAULT.history_floor)
    return metrics.hub_hourly_load(scans, m.dim_location)


def overstated_delivery_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parcels whose attempts or exceptions were counted more than once."""
    m = model(spark, sf_dir)
    scans = facts.milestone_scans(m.scan_fact, m.dim_biz_step, m.dim_location, DEFAULT.history_floor)
    return metrics.overstated_delivery_attempts(scans, m.journey)


def scorecard_restatements(spark: SparkSession, sf_dir: str, published: dt.datetime = PUBLISHED_BEFORE) -> DataFrame:
    """Scorecard groups that have changed since the version built at ``published``."""
    before = Model.from_sources(Sources(spark, sf_dir, before=published), DEFAULT)
    after = model(spark, sf_dir)
    return metrics.scorecard_restatements(before.mart, after.mart, after.dim_location, published.date())


def late_delivery_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What was known about each undelivered parcel a day before its promise."""
    m = model(spark, sf_dir)
    return lateness.late_delivery_features(
        contract.valid_scans(m.classified), Sources(spark, sf_dir).parcel_feed, m.journey
    )


def late_delivery_risk(spark: SparkSession, sf_dir: str, learn_before: dt.datetime = PUBLISHED_BEFORE) -> DataFrame:
    """How likely each parcel with a later cutoff is to miss its promise, learned from all earlier ones."""
    use_shared_checkpoints(spark)
    return lateness.late_delivery_risk(late_delivery_features(spark, sf_dir).checkpoint(), learn_before)


def forecast_depot_deliveries(
    spark: SparkSession, sf_dir: str, days: tuple[dt.date, dt.date] = FORECAST_DAYS
) -> DataFrame:
    """How many parcels each depot sent out for delivery on each day, and how many were expected that morning."""
    m = model(spark, sf_dir)
    workload = metrics.depot_daily_workload(m.stg_scans, m.dim_parcel, m.dim_location, DEFAULT.history_floor)
    return forecasts.forecast_depot_deliveries(
        contract.valid_scans(m.classified), Sources(spark, sf_dir).parcel_feed, m.dim_location, workload, *days
    )
