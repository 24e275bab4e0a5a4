"""The warehouse as one lazy DataFrame graph.

``Model`` derives every layer from the landed sources on first access:
classified feed -> raw tables -> staging -> dimensions -> facts -> mart.
Nothing runs until a caller acts on a DataFrame, and Catalyst plans each
request as a whole (pruning columns through the layers, pushing filters to
the Parquet scans). The stored build (``plans.warehouse``) writes the same
DataFrames; maintenance jobs substitute stored tables for some layers.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import contract, dimensions, facts, master, staging
from scantrail.plans.concurrent import run_all
from scantrail.plans.store import use_shared_checkpoints
from scantrail.sources.tables import read_source


class Sources:
    """The five landed tables under one directory, read lazily.

    With ``before``, feeds hold only what had landed by then, so that a past state of
    the warehouse can be built again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, before: dt.datetime | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.before = before

    def table(self, name: str) -> DataFrame:
        rows = read_source(self.spark, self.base_dir, name)
        landed = {"fetched_at", "snapshot_at"} & set(rows.columns)
        return rows.filter(F.col(*landed) < F.lit(self.before)) if self.before and landed else rows

    @cached_property
    def scan_feed(self) -> DataFrame:
        return self.table("scan_feed")

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @cached_property
    def parcel_feed(self) -> DataFrame:
        return self.table("parcel_feed")

    @cached_property
    def location_feed(self) -> DataFrame:
        return self.table("location_feed")

    @cached_property
    def step_vocabulary(self) -> DataFrame:
        return self.table("step_vocabulary")


class Model:
    """Lazily built warehouse layers over a scan feed and master data.

    ``scan_feed``, ``parcel_feed`` and friends default to the sources but
    can be replaced (a cut-off of the feed, a stored raw table) so the same
    graph serves full builds, incremental refreshes and checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        cfg: BuildConfig,
        scan_feed: DataFrame | None = None,
        parcel_feed: DataFrame | None = None,
        location_feed: DataFrame | None = None,
        step_vocabulary: DataFrame | None = None,
        raw_scans: DataFrame | None = None,
        scan_fact: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        raw_parcels: DataFrame | None = None,
        raw_locations: DataFrame | None = None,
        steps: DataFrame | None = None,
    ):
        self.spark = spark
        self.cfg = cfg
        self._scan_feed = scan_feed
        self._parcel_feed = parcel_feed
        self._location_feed = location_feed
        self._step_vocabulary = step_vocabulary
        self._raw_scans = raw_scans
        self._scan_fact = scan_fact
        self._quarantine = quarantine
        self._raw_parcels = raw_parcels
        self._raw_locations = raw_locations
        self._steps = steps

    @classmethod
    def from_sources(cls, sources: Sources, cfg: BuildConfig, **overrides) -> "Model":
        kwargs = dict(
            scan_feed=sources.scan_feed,
            parcel_feed=sources.parcel_feed,
            location_feed=sources.location_feed,
            step_vocabulary=sources.step_vocabulary,
        )
        kwargs.update(overrides)
        return cls(sources.spark, cfg, **kwargs)

    @property
    def salt(self) -> str:
        return self.cfg.key_salt

    # -- raw layer -----------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        """Every feed record flattened, parsed and classified (no JSON work)."""
        return contract.classify_feed(self._scan_feed)

    @cached_property
    def classified_with_payload(self) -> DataFrame:
        """The same with each record's JSON payload, for the quarantine side."""
        return contract.classify_feed(self._scan_feed, with_payload=True)

    @cached_property
    def raw_scans(self) -> DataFrame:
        if self._raw_scans is not None:
            return self._raw_scans.select(*contract.RAW_SCAN_COLUMNS)
        return contract.raw_scans(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        if self._quarantine is not None:
            return self._quarantine.select(*contract.QUARANTINE_COLUMNS)
        return contract.build_quarantine_rows(self.classified_with_payload)

    @cached_property
    def raw_parcels(self) -> DataFrame:
        if self._raw_parcels is not None:
            return self._raw_parcels.select(*master.RAW_PARCEL_COLUMNS)
        return master.load_parcel_master(self._parcel_feed)

    @cached_property
    def raw_locations(self) -> DataFrame:
        if self._raw_locations is not None:
            return self._raw_locations.select(*master.RAW_LOCATION_COLUMNS)
        return master.load_location_master(self._location_feed)

    @cached_property
    def steps(self) -> DataFrame:
        if self._steps is not None:
            return self._steps.select(*master.STEP_COLUMNS)
        return master.load_step_vocabulary(self._step_vocabulary)

    # -- staging -------------------------------------------------------
    @cached_property
    def stg_scans(self) -> DataFrame:
        return staging.stage_scan_events(self.raw_scans)

    @cached_property
    def stg_parcels(self) -> DataFrame:
        return staging.stage_parcels(self.raw_parcels)

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.stage_locations(self.raw_locations)

    @cached_property
    def stg_quarantine(self) -> DataFrame:
        return staging.stage_quarantine(self.quarantine)

    # -- dimensions ----------------------------------------------------
    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.stg_locations, self.salt)

    @cached_property
    def dim_biz_step(self) -> DataFrame:
        return dimensions.dim_biz_step(self.steps, self.salt)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return dimensions.dim_merchant(self.stg_parcels, self.salt)

    @cached_property
    def dim_parcel(self) -> DataFrame:
        return dimensions.dim_parcel(self.stg_parcels, self.salt)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.cfg.history_floor, self.cfg.as_of, self.salt)

    # -- facts ---------------------------------------------------------
    @cached_property
    def scan_fact(self) -> DataFrame:
        if self._scan_fact is not None:
            return self._scan_fact.select(*facts.SCAN_FACT_COLUMNS)
        return facts.fct_parcel_scan(self.stg_scans, self.salt, self.cfg.history_floor)

    @cached_property
    def scan_fact_wide(self) -> DataFrame:
        """Fact rows that still carry the staged GLN, step and disposition."""
        return facts.fct_parcel_scan(
            self.stg_scans, self.salt, self.cfg.history_floor, keep=("location_gln", "biz_step", "disposition")
        )

    @cached_property
    def milestones_with_hub(self) -> DataFrame:
        return facts.parcel_milestones(
            self.scan_fact, self.dim_biz_step, self.dim_location, self.cfg.history_floor, include_hub_gln=True
        )

    @cached_property
    def milestones(self) -> DataFrame:
        return facts.parcel_milestones(self.scan_fact, self.dim_biz_step, self.dim_location, self.cfg.history_floor)

    @cached_property
    def journey(self) -> DataFrame:
        return facts.fct_parcel_journey(self.dim_parcel, self.milestones, self.salt)

    @cached_property
    def journey_with_hub(self) -> DataFrame:
        return facts.fct_parcel_journey(self.dim_parcel, self.milestones_with_hub, self.salt, keep=("hub_gln",))

    @cached_property
    def mart(self) -> DataFrame:
        return facts.service_performance_daily(self.journey, self.dim_location, self.salt)

    def tables(self) -> dict[str, DataFrame]:
        """Every modelled layer by table name, for the quality checks."""
        return {
            "raw_scan_events": self.raw_scans,
            "raw_scan_events_quarantine": self.quarantine,
            "stg_scan_events": self.stg_scans,
            "stg_parcels": self.stg_parcels,
            "stg_locations": self.stg_locations,
            "stg_quarantine": self.stg_quarantine,
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_biz_step": self.dim_biz_step,
            "dim_merchant": self.dim_merchant,
            "dim_parcel": self.dim_parcel,
            "fct_parcel_scan": self.scan_fact,
            "fct_parcel_journey": self.journey,
            "service_performance_daily": self.mart,
        }

    def materialized(self) -> "Model":
        """The same model with its expensive layers written once to the
        shared checkpoint folder, each built from the copies before it.

        Raw tables first, then the scan fact, then the journey; staging and
        dimensions are narrow projections of the raw copies. Later reads see
        short plans and never re-derive a layer from the landed feed.
        """
        use_shared_checkpoints(self.spark)
        layers = ("raw_scans", "quarantine", "raw_parcels", "raw_locations", "steps")
        # The raw layers are independent of each other: write them at the same time.
        copies = run_all({name: (lambda name=name: getattr(self, name).checkpoint()) for name in layers})
        raw = Model(self.spark, self.cfg, **copies)
        done = Model(
            self.spark,
            self.cfg,
            raw_scans=raw.raw_scans,
            quarantine=raw.quarantine,
            raw_parcels=raw.raw_parcels,
            raw_locations=raw.raw_locations,
            steps=raw.steps,
            scan_fact=raw.scan_fact.checkpoint(),
        )
        done.__dict__["journey"] = done.journey.checkpoint()
        done.__dict__["mart"] = facts.service_performance_daily(done.journey, done.dim_location, done.salt).checkpoint()
        return done
