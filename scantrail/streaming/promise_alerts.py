"""Alerts for parcels whose promise passes without a delivery or return on record.

The scan feed is read as a stream. Its clock is the newest landing time read so far: a
parcel is alerted once the clock has passed its promise, if no closing scan had landed by
then. What a micro-batch finds is written to folders of its own::

    promise_alerts/scans/batch=<n>    for each parcel in the batch, what its scans show
    promise_alerts/clock/batch=<n>    the newest landing time in the batch
    promise_alerts/raised/batch=<n>   the alerts that the batch raised

Earlier folders are never changed, and a batch replayed after a crash writes its own
again from the same earlier ones, so each alert is raised once. What scans show is made of
minima and maxima: batches add up in any order, repeats change nothing, and a scan that
lands weeks late still counts. It can resolve an alert but never withdraw one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.operators import contract
from scantrail.plans.store import TableStore

SCANS = "promise_alerts/scans"
CLOCK = "promise_alerts/clock"
RAISED = "promise_alerts/raised"
LAST = "struct<event_time:timestamp,event_id:string,feed_offset:long,biz_step:string,location_gln:string>"
SCANS_SCHEMA = f"parcel_id string, closed_at timestamp, delivered_ts timestamp, last {LAST}, batch long"
CLOCK_SCHEMA = "newest timestamp, batch long"
RAISED_SCHEMA = (
    "parcel_id string, promised_delivery_ts timestamp, last_step string, last_location_gln string, batch long"
)


def _added_up(shown: DataFrame) -> DataFrame:
    """First landing of a closing scan, first delivery, and last scan known by the promise."""
    return shown.groupBy("parcel_id").agg(
        F.min("closed_at").alias("closed_at"),
        F.min("delivered_ts").alias("delivered_ts"),
        F.max("last").alias("last"),
    )


@dataclass
class PromiseAlerts:
    """Watches the scan feed for ``parcels`` (``parcel_id``, ``promised_delivery_ts``)."""

    store: TableStore
    parcels: DataFrame

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and raise the alerts that have come due."""
        folder = f"batch={int(batch_id)}"
        newest = batch.agg(F.max("fetched_at").alias("newest"))
        self.store.write(f"{CLOCK}/{folder}", newest)
        self.store.write(f"{SCANS}/{folder}", self._shown(contract.valid_scans(contract.classify_feed(batch))))

        upto = F.col("batch") <= int(batch_id)
        clock = self.store.read_or_empty(CLOCK, CLOCK_SCHEMA).where(upto).agg(F.max("newest")).first()[0]
        due = self.parcels.where(F.col("promised_delivery_ts") < F.lit(clock)).select("parcel_id", "promised_delivery_ts")
        raised = self.store.read_or_empty(RAISED, RAISED_SCHEMA).where(F.col("batch") < int(batch_id))
        alerts = (
            due.join(raised, "parcel_id", "left_anti")
            .join(_added_up(self._scans().where(upto)), "parcel_id", "left")
            .where("closed_at is null or closed_at > promised_delivery_ts")
        )
        self.store.write(
            f"{RAISED}/{folder}",
            alerts.select(
                "parcel_id",
                "promised_delivery_ts",
                F.col("last.biz_step").alias("last_step"),
                F.col("last.location_gln").alias("last_location_gln"),
            ),
        )

    def _shown(self, scans: DataFrame) -> DataFrame:
        closing = (F.col("biz_step") == "delivering") | (F.col("disposition") == "returned")
        # Scans of a parcel without a known promise count as known in time.
        in_time = F.coalesce(F.col("landed_at") <= F.col("promised_delivery_ts"), F.lit(True))
        last = F.struct("event_time", "event_id", "feed_offset", "biz_step", "location_gln")
        promises = self.parcels.select("parcel_id", "promised_delivery_ts")
        shown = scans.join(promises, "parcel_id", "left").select(
            "parcel_id",
            F.when(closing, F.col("landed_at")).alias("closed_at"),
            F.when(F.col("biz_step") == "delivering", F.col("event_time")).alias("delivered_ts"),
            F.when(in_time, last).alias("last"),
        )
        return _added_up(shown)

    def _scans(self) -> DataFrame:
        return self.store.read_or_empty(SCANS, SCANS_SCHEMA)

    def alerts(self) -> DataFrame:
        """Every alert raised so far, with when it was resolved. It was a false alarm if
        the parcel had been delivered by its promise and only the scan landed late."""
        delivered = F.col("delivered_ts") <= F.col("promised_delivery_ts")
        return (
            self.store.read_or_empty(RAISED, RAISED_SCHEMA)
            .join(_added_up(self._scans()), "parcel_id", "left")
            .select(
                "parcel_id",
                "promised_delivery_ts",
                "last_step",
                "last_location_gln",
                F.col("closed_at").alias("resolved_at"),
                F.coalesce(delivered, F.lit(False)).alias("false_alarm"),
            )
        )
