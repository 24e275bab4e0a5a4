"""Versions of the modelled tables, published to readers once their checks pass.

Every build writes into folders of its own, so nothing that readers see is ever
overwritten::

    versions/<table>/build=<n>/   what build n wrote
    versions/_builds              for each finished build, the build that wrote each event day
    versions/_published           one row for each publication or rollback

A build that replaces some event days of the scan fact writes only these; its version
takes the other days from the folders of earlier builds. ``_builds`` and ``_published``
gain one row at a time, in one file that appears whole. A build that crashes leaves
folders to which no row points; the next one writes over them. Readers take all tables
from the version in the newest row of ``_published``, never a mix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.functions.audit import audit_columns
from scantrail.operators import facts, quality
from scantrail.plans import maintenance
from scantrail.plans.concurrent import run_all
from scantrail.plans.model import Model
from scantrail.plans.store import TableStore
from scantrail.plans.warehouse import MODELS

FACT = maintenance.FACT
DAY = maintenance.FACT_PARTITION
DIMENSIONS = ("dim_location", "dim_biz_step", "dim_merchant", "dim_parcel")
TABLES = (*DIMENSIONS, FACT, "fct_parcel_journey", "service_performance_daily")
BUILDS = "versions/_builds"
BUILDS_SCHEMA = "build long, days map<date, long>"
PUBLISHED = "versions/_published"
PUBLISHED_SCHEMA = "place long, build long"


class BuildHeldBack(quality.QualityCheckFailed):
    """Raised when blocking checks return rows; readers keep the version they had."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(list(failures))
        self.failures = failures


class Versions:
    """The versions of one warehouse."""

    def __init__(self, store: TableStore):
        self.store = store

    # -- reading -----------------------------------------------------------

    def _days(self, build: int) -> dict[dt.date, int]:
        row = self.store.read_or_empty(BUILDS, BUILDS_SCHEMA).where(F.col("build") == build).first()
        if row is None:
            raise LookupError(f"no finished build {build}")
        return row.days

    def latest(self) -> int | None:
        """The newest finished build, published or not."""
        return self.store.read_or_empty(BUILDS, BUILDS_SCHEMA).agg(F.max("build")).first()[0]

    def published(self) -> int | None:
        """The build that readers see."""
        return self.store.read_or_empty(PUBLISHED, PUBLISHED_SCHEMA).agg(F.max_by("build", "place")).first()[0]

    def _fact(self, days: dict[dt.date, int], empty: str) -> DataFrame:
        """The scan fact with each event day from the build that wrote it."""
        if not days:
            return self.store.read(empty)
        folder = self.store.path(f"versions/{FACT}")
        paths = [f"{folder}/build={build}/{DAY}={day.isoformat()}" for day, build in sorted(days.items())]
        return self.store.spark.read.option("basePath", folder).parquet(*paths).drop("build")

    def tables(self, build: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version: that of ``build``, or the published one."""
        build = self.published() if build is None else build
        if build is None:
            raise LookupError("nothing has been published")
        version = {name: self.store.read(f"versions/{name}/build={build}") for name in TABLES if name != FACT}
        return {**version, FACT: self._fact(self._days(build), f"versions/{FACT}/build={build}")}

    # -- writing -----------------------------------------------------------

    def build(self, model: Model, days: Sequence[dt.date] | None = None) -> int:
        """Write a new version and return its number; readers don't see it yet.

        With ``days``, these event days of the scan fact are replaced whole and all others
        are those of the build before. Everything else is built anew.
        """
        store, cfg = self.store, model.cfg
        before = self.latest()
        build = (before or 0) + 1

        def write(name: str, rows: DataFrame, **layout) -> DataFrame:
            path = f"versions/{name}/build={build}"
            store.write(path, audit_columns(rows, MODELS[name][0], name, cfg), **layout)
            return store.read(path)

        def write_fact() -> DataFrame:
            path = f"versions/{FACT}/build={build}"
            landed = maintenance.fact_scans(model.raw_scans, cfg, days)
            if days is not None:
                landed = landed.where(F.col(DAY).isin(*days))
            maintenance.write_partitioned_fact(store, landed, name=path, complete=maintenance.keyed_scans(cfg))
            return store.read(path)

        tasks = {name: (lambda name=name: write(name, getattr(model, name))) for name in DIMENSIONS}
        tasks[FACT] = write_fact
        out = run_all(tasks)

        kept = {} if days is None or before is None else {d: b for d, b in self._days(before).items() if d not in set(days)}
        written = {row[0]: build for row in out[FACT].select(DAY).distinct().collect()}
        scans = self._fact(kept | written, f"versions/{FACT}/build={build}")
        milestones = facts.parcel_milestones(scans, out["dim_biz_step"], out["dim_location"], cfg.history_floor)
        parcels = out["dim_parcel"].select(*model.dim_parcel.columns)
        journey = write("fct_parcel_journey", facts.fct_parcel_journey(parcels, milestones, cfg.key_salt))
        journey = journey.select(*facts.JOURNEY_COLUMNS)
        write("service_performance_daily", facts.service_performance_daily(journey, out["dim_location"], cfg.key_salt))
        store.append(BUILDS, store.spark.createDataFrame([(build, kept | written)], BUILDS_SCHEMA).coalesce(1))
        return build

    def publish(self, build: int) -> None:
        """Let readers see a finished build."""
        self._days(build)  # refuses a build that never finished
        log = self.store.read_or_empty(PUBLISHED, PUBLISHED_SCHEMA)
        place = (log.agg(F.max("place")).first()[0] or 0) + 1
        self.store.append(PUBLISHED, self.store.spark.createDataFrame([(place, build)], PUBLISHED_SCHEMA).coalesce(1))

    def publish_if_sound(self, build: int, model: Model, blocking: Sequence[str]) -> None:
        """Publish a build if none of the ``blocking`` checks returns a row on its tables."""
        cfg: BuildConfig = model.cfg
        tables = {**model.tables(), **self.tables(build)}
        checks = quality.singular_checks(tables, cfg.history_floor, cfg.max_quarantine_rate, cfg.lost_parcel_days)
        unknown = set(blocking) - {check.name for check in checks}
        if unknown:
            raise ValueError(f"unknown checks: {', '.join(sorted(unknown))}")
        failures = {check.name: check.failures.count() for check in checks if check.name in blocking}
        failures = {name: n for name, n in failures.items() if n}
        if failures:
            raise BuildHeldBack(failures)
        self.publish(build)

    def roll_back(self) -> int:
        """Return readers to the newest published build before the one that they see."""
        log = self.store.read_or_empty(PUBLISHED, PUBLISHED_SCHEMA)
        earlier = log.where(F.col("build") < (self.published() or 0)).agg(F.max("build")).first()[0]
        if earlier is None:
            raise LookupError("no earlier version has been published")
        self.publish(earlier)
        return earlier
