"""Masking keeps keys joinable and refuses empty tags or unknown roles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scantrail.config import BuildConfig
from scantrail.operators import governance
from scantrail.plans.model import Model, Sources


def test_analyst_sees_null_tracking_numbers_but_same_key_groups(spark, sf_small):
    m = Model.from_sources(Sources(spark, sf_small), BuildConfig())
    masked = governance.mask_table(m.journey, "fct_parcel_journey", "analyst")
    assert masked.filter(F.col("parcel_id").isNotNull()).count() == 0
    assert masked.columns == m.journey.columns
    by_key = masked.groupBy("merchant__fk").count().exceptAll(m.journey.groupBy("merchant__fk").count())
    assert by_key.count() == 0
    joined = masked.join(m.dim_parcel.select(F.col("parcel__sk").alias("parcel__fk")), "parcel__fk")
    assert joined.count() == m.journey.count()
    assert masked.schema["parcel_id"].metadata == {"policy_tag": "tracking_number"}
    pipeline = governance.mask_table(m.journey, "fct_parcel_journey", "pipeline")
    assert pipeline.exceptAll(m.journey).count() == 0


def test_masking_refuses_empty_tags_and_roles(spark):
    df = spark.createDataFrame([("x",)], "parcel_id string")
    with pytest.raises(ValueError):
        governance.mask_columns(df, {}, "analyst")
    with pytest.raises(ValueError):
        governance.mask_columns(df, {"parcel_id": "tracking_number"}, "")


def test_served_tables_show_no_tracking_number(spark, sf_small):
    m = Model.from_sources(Sources(spark, sf_small), BuildConfig()).materialized()
    tables = {**m.tables(), "parcel_milestones": m.milestones}
    profile = governance.profile_served(tables, "analyst").collect()
    assert {r.table_name for r in profile} == set(governance.SERVED)
    numbers = [r for r in profile if r.column_name == "parcel_id"]
    assert len(numbers) == 4 and all(r.rows and not r.visible_values and not r.exposed_values for r in numbers)
    # Some event ids are built from the tracking number.
    leaks = m.scan_fact.where("contains(event_id, parcel_id)").count()
    assert [r.exposed_values for r in profile if r.column_name == "event_id"] == [leaks]
    for r in profile:
        if r.column_name != "parcel_id":
            assert r.visible_values == tables[r.table_name].where(F.col(r.column_name).isNotNull()).count()
    true = governance.serve_tables(tables, "pipeline")
    assert true["dim_parcel"].exceptAll(m.dim_parcel).isEmpty()
    for role, tags in (("", governance.POLICY_TAGS), ("analyst", {}), ("analyst", {"dim_parcel": {"parcel_id": "x"}})):
        with pytest.raises(ValueError):
            governance.serve_tables(tables, role, tags)
