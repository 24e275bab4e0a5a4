"""Judge quarantined records again after their producer's fault is known.

A quarantine row holds its record's whole payload, so the record can be restored,
corrected and classified like a new one. What then meets the contract is merged into
the raw scans, unless these already hold the same or a later version. The quarantine
table and the feed cursor stay as they are, and a second replay loads nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scantrail.functions.parsing import parse_instant
from scantrail.operators import contract
from scantrail.plans import ingest
from scantrail.plans.store import CursorStore, TableStore
from scantrail.sources.tables import SCAN_FEED_SCHEMA

PAYLOAD = T.StructType([f for f in SCAN_FEED_SCHEMA.fields if f.name != "fetched_at"])


def quarantined_records(quarantine: DataFrame) -> DataFrame:
    """The feed records that quarantine rows keep, with key, stored violation and landing time."""
    record = F.from_json("payload", PAYLOAD).alias("record")
    rows = quarantine.select("quarantine_key", F.col("violation").alias("stored_violation"), "landed_at", record)
    return rows.select("quarantine_key", "stored_violation", "record.*", F.col("landed_at").alias("fetched_at"))


def record_time_from_landing(records: DataFrame) -> DataFrame:
    """Give records without a readable record time that of their landing."""
    landed = F.concat(F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    return records.withColumn("record_time", F.when(parse_instant("record_time").isNull(), landed).otherwise(F.col("record_time")))


def replay_quarantine(store: TableStore, correct: Callable[[DataFrame], DataFrame], replayed_at: dt.datetime) -> DataFrame:
    """Correct and judge every quarantined record and load those that pass.

    ``correct`` maps records to corrected ones. Loaded scans count as landed at
    ``replayed_at``, which gives them a fresh retention time. Returns ``quarantine_key``,
    ``violation``, ``new_violation`` and ``outcome``: rejected, superseded or loaded.
    """
    corrected = correct(quarantined_records(store.read(ingest.RAW_QUARANTINE)))
    records = store.stage(corrected.withColumn("fetched_at", F.lit(replayed_at).cast("timestamp")))
    judged = contract.classify_feed(records, keep=("quarantine_key", "stored_violation"))
    stored = store.read_or_empty(ingest.RAW_SCANS, T._parse_datatype_string(contract.RAW_SCAN_SCHEMA))
    held = stored.select("event_id", F.col("feed_offset").alias("held_offset"))
    outcome = (
        F.when(F.col("violation").isNotNull(), "rejected")
        .when(F.col("held_offset") >= F.col("feed_offset"), "superseded")
        .otherwise("loaded")
    )
    results = store.stage(
        judged.join(held, "event_id", "left").select(
            "quarantine_key", F.col("stored_violation").alias("violation"), F.col("violation").alias("new_violation"), outcome.alias("outcome")
        )
    )
    loaded = records.join(results.where("outcome = 'loaded'").select("quarantine_key"), "quarantine_key", "left_semi")
    last_load, _ = CursorStore(store).latest()
    ingest.merge_valid_batch(store, loaded.select(*SCAN_FEED_SCHEMA.names), last_load)
    return results
