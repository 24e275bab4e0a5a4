"""Connected components of a graph that lies in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each end of the edges ``a`` - ``b`` is connected with, as
    ``id`` and ``component``.

    In each round, a node takes the smallest label of its neighbours and then the
    label of the node which that label names. So labels cover twice the distance each
    time. Each round is written to the shared folder; only a count of changes reaches
    the driver.
    """
    there = edges.where("a != b").select("a", "b")
    both = stored(there.union(there.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "id"), "labels")
    while True:
        of_neighbour = labels.select(F.col("id").alias("b"), "label")
        nearby = both.join(of_neighbour, "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        lower = labels.join(nearby, "id").select("id", "label", F.least("label", "near").alias("lower"))
        named = labels.select(F.col("id").alias("lower"), F.col("label").alias("next"))
        new = lower.join(named, "lower").select(
            "id", F.least("lower", "next").alias("label"), (F.least("lower", "next") != F.col("label")).alias("changed")
        )
        new = stored(new, "labels")
        labels = new.select("id", "label")
        if not new.where("changed").limit(1).count():
            return labels.withColumnRenamed("label", "component")
