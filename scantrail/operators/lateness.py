"""What was known about each parcel a day before its promise, and how likely it was to be late.

Features are cut off at each parcel's own time, by when records landed and not by when
scans happened, so a model learns only from what an operator could have seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.functions.dedup import latest_per_key
from scantrail.functions.keys import duration_hours
from scantrail.functions.parsing import parse_instant
from scantrail.operators.contract import SCAN_ORDER

FEATURES = (
    "parcel__fk",
    "cutoff_ts",
    "service_level",
    "weight_kg",
    "known_scans",
    "attempts",
    "last_step",
    "last_location_gln",
    "hours_since_last_scan",
    "at_destination",
    "is_late",
)


def first_records(parcel_feed: DataFrame) -> DataFrame:
    """Each parcel as its earliest snapshot described it."""
    kept = ("service_level", "weight_kg", "destination_gln", "promised_delivery_at")
    first = parcel_feed.groupBy("parcel_id").agg(F.min_by(F.struct(*kept), F.struct("snapshot_at", *kept)).alias("first"))
    return first.select("parcel_id", "first.*").withColumn("promise", parse_instant("promised_delivery_at"))


def late_delivery_features(
    scans: DataFrame, parcel_feed: DataFrame, journeys: DataFrame, notice: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """One row for each parcel with a journey that was neither delivered nor returned,
    as far as was known ``notice`` before its first promise.

    ``scans`` are all valid records of the feed, repeats included. Of the copies of an
    event that had landed by then, the one with the highest feed offset counts.
    ``is_late`` is the outcome, from the journey as it stands now.
    """
    parcels = first_records(parcel_feed).withColumn("cutoff_ts", F.col("promise") - F.lit(notice))
    landed = scans.join(parcels.select("parcel_id", "cutoff_ts"), "parcel_id").where("landed_at < cutoff_ts")
    known = latest_per_key(landed.drop("cutoff_ts"), ["parcel_id", "event_id"], SCAN_ORDER)
    newest = F.struct("event_time", "event_id")
    per_parcel = known.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("known_scans"),
        F.count_if(F.col("biz_step") == "shipping").alias("attempts"),
        F.max_by(F.struct("biz_step", "location_gln", "event_time"), newest).alias("last"),
        F.bool_or((F.col("biz_step") == "delivering") | (F.col("disposition") == "returned")).alias("closed"),
    )
    current = journeys.select("parcel_id", "parcel__fk", "delivered_ts")
    rows = current.join(parcels, "parcel_id").join(per_parcel, "parcel_id", "left").where("closed is not true")
    return rows.select(
        "parcel__fk",
        "cutoff_ts",
        "service_level",
        "weight_kg",
        F.coalesce("known_scans", F.lit(0).cast("long")).alias("known_scans"),
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.col("last.biz_step").alias("last_step"),
        F.col("last.location_gln").alias("last_location_gln"),
        duration_hours(F.col("last.event_time"), F.col("cutoff_ts")).alias("hours_since_last_scan"),
        F.coalesce(F.col("last.location_gln") == F.col("destination_gln"), F.lit(False)).alias("at_destination"),
        (~F.coalesce(F.col("delivered_ts") <= F.col("promise"), F.lit(False))).alias("is_late"),
    )


def model_inputs() -> Column:
    """The features as numbers. Missing values have an input of their own, and steps and
    service levels one each, so that no parcel is left out."""
    step, hours, weight = F.col("last_step"), F.col("hours_since_last_scan"), F.col("weight_kg")
    steps = ("commissioning", "receiving", "arriving", "departing", "shipping", "holding")
    flags = [step == s for s in steps] + [F.lower("service_level") == s for s in ("express", "economy")]
    flags += [F.col("at_destination"), F.col("known_scans") == 0, weight.isNull()]
    # Long silence means something else after each step.
    silence = F.log1p(F.greatest(F.coalesce(hours, F.lit(0.0)), F.lit(0.0)))
    numbers = [silence] + [F.when(step == s, silence).otherwise(0.0) for s in steps]
    numbers += [F.log1p(F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(0.0))), F.log1p("known_scans"), F.log1p("attempts")]
    return array_to_vector(F.array(*[F.coalesce(f, F.lit(False)).cast("double") for f in flags], *numbers))


def late_delivery_risk(features: DataFrame, learn_before: dt.datetime) -> DataFrame:
    """The probability that each parcel with a cutoff from ``learn_before`` on comes late.

    A logistic regression learns from all parcels with an earlier cutoff. Its mean
    probability over these equals their share of late ones. Where they show only one
    outcome or there are none, every parcel gets that share, or one half.
    """
    earlier = F.coalesce(F.col("cutoff_ts") < F.lit(learn_before), F.lit(False))
    learned = features.where(earlier).select(F.col("is_late").cast("double").alias("label"), model_inputs().alias("features"))
    scored = features.where(~earlier)
    seen = learned.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("late")).first()
    if not seen.n or seen.late in (0, seen.n):
        probability = F.lit(seen.late / seen.n if seen.n else 0.5)
        return scored.select("parcel__fk", "cutoff_ts", probability.alias("late_probability"), "is_late")
    model = LogisticRegression(maxIter=50, regParam=1e-3, probabilityCol="probabilities").fit(learned)
    judged = model.transform(scored.withColumn("features", model_inputs()))
    late = F.get(vector_to_array("probabilities"), 1)
    return judged.select("parcel__fk", "cutoff_ts", late.alias("late_probability"), "is_late")
