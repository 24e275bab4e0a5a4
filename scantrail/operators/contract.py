"""Data contract on feed records: classify, quarantine, keep the valid side.

Every record is classified once with an ordered ``when`` chain that names
the first required field it lacks. The valid side becomes the raw scan table
(one row per event id) and the rejected side the keyed quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.functions.dedup import latest_per_key
from scantrail.functions.partitioning import spread
from scantrail.functions.parsing import parse_instant
from scantrail.operators.flatten import flat_columns

# Required fields, in the order the contract tests them; the first absent one is named.
REQUIRED_FIELDS = (
    "feed_offset",
    "event_id",
    "parcel_id",
    "event_time",
    "record_time",
    "biz_step",
    "disposition",
    "location_gln",
)

VIOLATIONS = tuple(f"missing_{f}" for f in REQUIRED_FIELDS)

RAW_SCAN_COLUMNS = (
    "feed_offset",
    "event_id",
    "parcel_id",
    "event_time",
    "record_time",
    "biz_step",
    "disposition",
    "location_gln",
    "read_point",
    "landed_at",
)

RAW_SCAN_SCHEMA = (
    "feed_offset bigint, event_id string, parcel_id string, event_time timestamp, record_time timestamp, "
    "biz_step string, disposition string, location_gln string, read_point string, landed_at timestamp"
)

QUARANTINE_COLUMNS = (
    "quarantine_key",
    "violation",
    "payload",
    "feed_offset",
    "event_id",
    "event_time",
    "record_time",
    "landed_at",
)


def _absent(field: str) -> Column:
    c = F.col(field)
    if field == "feed_offset":
        return c.isNull() | (c == 0)
    if field in ("event_time", "record_time"):
        # Present only when the text parses as an ISO-8601 instant.
        return F.col(f"{field}_ts").isNull()
    return c.isNull() | (c == "")


def violation_column() -> Column:
    """'missing_<field>' for the first absent required field, else null."""
    expr = None
    for field in REQUIRED_FIELDS:
        expr = F.when(_absent(field), F.lit(f"missing_{field}")) if expr is None else expr.when(
            _absent(field), F.lit(f"missing_{field}")
        )
    return expr.otherwise(F.lit(None).cast("string"))


def payload_column(feed: DataFrame, prefix: str = "") -> Column:
    """The record as compact JSON: every column but ``fetched_at``, keys
    sorted, null fields omitted, structs as objects. ``prefix`` names the struct
    that holds the columns, if any."""
    names = sorted(c for c in feed.columns if c != "fetched_at")
    return F.to_json(F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in names]))


def classify_feed(
    feed: DataFrame, with_payload: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Flatten every feed record, parse its times and name its violation.

    Adds ``event_ts``/``record_ts`` (parsed instants, null when unparseable)
    and ``violation``. Optionally keeps the JSON payload of rejected records.
    ``keep`` carries further columns of ``feed``. With either, the input is first
    dealt out to the number of tasks that the session sets for feeds, if any.
    """
    if with_payload or keep:
        feed = spread(feed)
    cols = [*flat_columns(feed), *keep]
    if with_payload:
        cols.append(F.struct(*[c for c in feed.columns if c != "fetched_at"]).alias("_record"))
    flat = feed.select(*cols)
    parsed = flat.withColumns(
        {"event_time_ts": parse_instant("event_time"), "record_time_ts": parse_instant("record_time")}
    )
    judged = parsed.withColumn("violation", violation_column())
    if with_payload:
        payload = F.when(F.col("violation").isNotNull(), payload_column(feed, "_record."))
        judged = judged.withColumn("payload", payload).drop("_record")
    return judged


def classify_contract_violations(feed: DataFrame) -> DataFrame:
    """One row per feed record (repeats included) with its violation or null."""
    return classify_feed(feed).select("feed_offset", "event_id", F.col("landed_at").alias("fetched_at"), "violation")


def _typed_valid(classified: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    return classified.filter(F.col("violation").isNull()).select(
        "feed_offset",
        "event_id",
        "parcel_id",
        F.col("event_time_ts").alias("event_time"),
        F.col("record_time_ts").alias("record_time"),
        "biz_step",
        "disposition",
        "location_gln",
        "read_point",
        "landed_at",
        *extra_cols,
    )


def valid_scans(classified: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Valid records with typed times, every copy kept (input to a merge)."""
    return _typed_valid(classified, extra_cols)


# Winner among copies of one event id: highest feed offset, then the latest
# landing, then the remaining fields (null lowest) so that copies differing
# only in an optional field resolve the same way on every run.
SCAN_ORDER = (
    "feed_offset",
    "landed_at",
    "record_time",
    "event_time",
    "parcel_id",
    "biz_step",
    "disposition",
    "location_gln",
    "read_point",
)


def raw_scans(classified: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per event id among valid records: the copy with the highest
    feed offset, then the latest landing (exact repeats count once)."""
    # The sort-based dedup is the costly step; spread it like the JSON work.
    valid = spread(_typed_valid(classified, extra_cols))
    return latest_per_key(valid, ["event_id"], list(SCAN_ORDER))


def quarantine_candidates(classified: DataFrame) -> DataFrame:
    """Rejected records shaped as quarantine rows, every copy kept."""
    rejected = classified.filter(F.col("violation").isNotNull())
    key = F.coalesce(F.nullif(F.col("event_id"), F.lit("")), F.sha1(F.col("payload")))
    return rejected.select(
        key.alias("quarantine_key"),
        "violation",
        "payload",
        "feed_offset",
        "event_id",
        F.col("event_time_ts").alias("event_time"),
        F.col("record_time_ts").alias("record_time"),
        "landed_at",
    )


def build_quarantine_rows(classified: DataFrame) -> DataFrame:
    """Keyed quarantine table: one row per key, the copy with the highest
    feed offset (nulls lowest). The key is the event id, else the SHA-1 of
    the key-sorted payload, so an id-less record re-sent with its keys
    reordered is still one row."""
    return latest_per_key(
        quarantine_candidates(classified), ["quarantine_key"], ["feed_offset", "landed_at", "payload"]
    )
